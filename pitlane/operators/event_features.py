"""Event feature blocks over a point-in-time history.

Each block reads the history produced by ``point_in_time_history`` (one row
per event, strictly before the lead's cutoff, with ``hours_before_assignment``)
and groups by lead, or by lead and a category. Grouped aggregates combine
partially on the map side, so a lead with a very large history costs no more
than its share of the scan. Order-dependent blocks use ``history.sequence``.

Long-format blocks return one row per (lead, category, window); the wide
feature matrix is built by ``wide_event_features`` from a learned vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane import spec as S
from pitlane.functions.columns import decay_weight, entropy_from_counts, hours_between, n_if, slot_text
from pitlane.functions.frames import unpivot_structs
from pitlane.operators.history import HOURS, sequence
from pitlane.spec import DEFAULT_EVENT_SPEC, EventSpec

def _h() -> Column:
    return F.col(HOURS)


def _latest(fields: list[str], spec: EventSpec) -> Column:
    return F.max_by(F.struct(*fields), F.struct(spec.event_time, spec.tiebreak))


# ---------------------------------------------------------------- per lead


def activity_summary(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Event count, youngest and oldest age, active span and distinct active days."""
    agg = history.groupBy(spec.key).agg(
        F.count("*").alias("event_count"),
        F.min(_h()).alias("event_recency_hours"),
        F.max(_h()).alias("event_oldest_hours"),
        F.size(F.collect_set(F.to_date(spec.event_time))).cast("long").alias("event_active_days"),
    )
    return agg.select(
        spec.key,
        "event_count",
        "event_recency_hours",
        "event_oldest_hours",
        (F.col("event_oldest_hours") - F.col("event_recency_hours")).alias("event_active_span_hours"),
        "event_active_days",
    )


def distinct_counts(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Distinct non-NULL types, contexts and slots.

    The value domains are small, so a collected set per lead stays bounded
    and needs no extra exchange (unlike several exact distinct counts).
    """
    return history.groupBy(spec.key).agg(
        F.size(F.collect_set(spec.event_type)).cast("long").alias("event_type_nunique"),
        F.size(F.collect_set(spec.context)).cast("long").alias("event_ctx_nunique"),
        F.size(F.collect_set(spec.slot)).cast("long").alias("event_src_nunique"),
    )


def value_stats(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Mean, sample deviation, min and max of price and slot."""
    out = []
    for c, prefix in ((spec.price, "event_price"), (spec.slot, "event_src")):
        out += [
            F.avg(c).alias(f"{prefix}_mean"),
            F.stddev_samp(c).alias(f"{prefix}_std"),
            F.min(c).alias(f"{prefix}_min"),
            F.max(c).alias(f"{prefix}_max"),
        ]
    return history.groupBy(spec.key).agg(*out)


def entropy(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Shannon entropy in nats of type, context and slot; NULL is its own value.

    Counts per (lead, column, value) are combined first, then per lead.
    """
    parts = [("type", spec.event_type), ("ctx", spec.context), ("src", spec.slot)]
    tagged = history.select(
        spec.key,
        F.inline(
            F.array(*[F.struct(F.lit(tag).alias("_c"), F.col(c).cast("string").alias("_v")) for tag, c in parts])
        ),
    )
    counts = tagged.groupBy(spec.key, "_c", "_v").agg(F.count("*").alias("_n"))
    n_log_n = F.col("_n") * F.log(F.col("_n").cast("double"))
    per_lead = counts.groupBy(spec.key).agg(
        *[F.sum(F.when(F.col("_c") == tag, F.col("_n"))).alias(f"_n_{tag}") for tag, _ in parts],
        *[F.sum(F.when(F.col("_c") == tag, n_log_n)).alias(f"_s_{tag}") for tag, _ in parts],
    )
    return per_lead.select(
        spec.key,
        *[entropy_from_counts(F.col(f"_n_{tag}"), F.col(f"_s_{tag}")).alias(f"event_{tag}_entropy") for tag, _ in parts],
    )


def last_event(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Backward as-of lookup: the fields of the latest event before the cutoff.

    Latest by event time, then by tiebreak id. NULL fields stay NULL.
    """
    fields = [spec.tiebreak, spec.event_type, spec.context, spec.slot, spec.price]
    agg = history.groupBy(spec.key).agg(_latest(fields, spec).alias("_l"))
    return agg.select(
        spec.key,
        F.col(f"_l.{spec.tiebreak}").alias("last_event_id"),
        F.col(f"_l.{spec.event_type}").alias("last_event_type"),
        F.col(f"_l.{spec.context}").alias("last_event_ctx"),
        slot_text(F.col(f"_l.{spec.slot}")).alias("last_event_src"),
        F.col(f"_l.{spec.price}").alias("last_event_price"),
    )


# ---------------------------------------------------------- per category


def type_breakdown(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Per (lead, type): count, share of all history, recency, mean price, day-window counts."""
    totals = history.groupBy(spec.key).agg(F.count("*").alias("_total"))
    per = history.where(F.col(spec.event_type).isNotNull()).groupBy(spec.key, spec.event_type).agg(
        F.count("*").alias("event_count"),
        F.min(_h()).alias("recency_hours"),
        F.avg(spec.price).alias("price_mean"),
        *[n_if(_h() <= 24 * d).cast("long").alias(f"count_{d}d") for d in spec.day_windows],
    )
    return per.join(totals, spec.key).select(
        spec.key,
        spec.event_type,
        "event_count",
        (F.col("event_count") / F.col("_total")).alias("share"),
        "recency_hours",
        "price_mean",
        *[f"count_{d}d" for d in spec.day_windows],
    )


def context_breakdown(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Per (lead, context): count, share of all history and recency."""
    totals = history.groupBy(spec.key).agg(F.count("*").alias("_total"))
    per = history.where(F.col(spec.context).isNotNull()).groupBy(spec.key, spec.context).agg(
        F.count("*").alias("event_count"), F.min(_h()).alias("recency_hours")
    )
    return per.join(totals, spec.key).select(
        spec.key,
        spec.context,
        "event_count",
        (F.col("event_count") / F.col("_total")).alias("share"),
        "recency_hours",
    )


def hour_window_counts(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Per (lead, type or '*', window): rows with h <= W; only non-zero counts."""
    counts = [n_if(_h() <= w).cast("long").alias(f"_w{w}") for w in spec.hour_windows]
    total = history.groupBy(spec.key).agg(*counts).withColumn(spec.event_type, F.lit("*"))
    per_type = history.where(F.col(spec.event_type).isNotNull()).groupBy(spec.key, spec.event_type).agg(*counts)
    both = total.unionByName(per_type)
    long = unpivot_structs(
        both,
        [spec.key, spec.event_type],
        [F.struct(F.lit(w).cast("int").alias("window_hours"), F.col(f"_w{w}").alias("n_events")) for w in spec.hour_windows],
    )
    return long.where(F.col("n_events").isNotNull())


def decayed_activity(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Per (lead, scope, value, half-life): sum of 2^(-h/_h()) over the group's rows."""
    sums = [F.sum(decay_weight(_h(), hl)).alias(f"_d{hl}") for hl in spec.half_lives]
    scopes = [
        history.groupBy(spec.key).agg(*sums).select(spec.key, F.lit("all").alias("scope"), F.lit("*").alias("value"), *[f"_d{hl}" for hl in spec.half_lives]),
        history.where(F.col(spec.event_type).isNotNull())
        .groupBy(spec.key, F.col(spec.event_type).alias("value"))
        .agg(*sums)
        .select(spec.key, F.lit("type").alias("scope"), "value", *[f"_d{hl}" for hl in spec.half_lives]),
        history.where(F.col(spec.context).isNotNull())
        .groupBy(spec.key, F.col(spec.context).alias("value"))
        .agg(*sums)
        .select(spec.key, F.lit("context").alias("scope"), "value", *[f"_d{hl}" for hl in spec.half_lives]),
    ]
    both = scopes[0].unionByName(scopes[1]).unionByName(scopes[2])
    return unpivot_structs(
        both,
        [spec.key, "scope", "value"],
        [F.struct(F.lit(hl).cast("int").alias("half_life_hours"), F.col(f"_d{hl}").alias("decay")) for hl in spec.half_lives],
    )


def type_context_cross(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Per (lead, type, context) pair, with 'nan' for a NULL side: count and recency."""
    return (
        history.groupBy(
            spec.key,
            F.coalesce(F.col(spec.event_type), F.lit(S.NULL_SIDE_TEXT)).alias("pair_type"),
            F.coalesce(F.col(spec.context), F.lit(S.NULL_SIDE_TEXT)).alias("pair_ctx"),
        )
        .agg(F.count("*").alias("event_count"), F.min(_h()).alias("recency_hours"))
    )


# ------------------------------------------------------ order dependent


def with_sequence(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    return sequence(history, spec, carry=(spec.event_type,))


def inter_event_gaps(seq: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Mean, sample deviation and minimum of the hours between consecutive events."""
    gap = hours_between(f"prev_{spec.event_time}", spec.event_time)
    return seq.groupBy(spec.key).agg(
        F.avg(gap).alias("event_gap_mean_hours"),
        F.stddev_samp(gap).alias("event_gap_std_hours"),
        F.min(gap).alias("event_gap_min_hours"),
    )


def type_transitions(seq: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Count of each consecutive (previous type, type) pair; a NULL side breaks the pair."""
    prev = F.col(f"prev_{spec.event_type}")
    return (
        seq.where(prev.isNotNull() & F.col(spec.event_type).isNotNull())
        .groupBy(spec.key, prev.alias("prev_type"), F.col(spec.event_type).alias("cur_type"))
        .agg(F.count("*").alias("n_transitions"))
    )


def type_change_flag(spec: EventSpec = DEFAULT_EVENT_SPEC) -> Column:
    """A change: the previous type is known and differs from this row's (NULL counts as different)."""
    prev = F.col(f"prev_{spec.event_type}")
    return prev.isNotNull() & ~prev.eqNullSafe(F.col(spec.event_type))


def type_change_count(seq: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    return seq.groupBy(spec.key).agg(F.count_if(type_change_flag(spec)).cast("long").alias("event_type_change_count"))


def recent_events(history: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """The latest events of each lead, position 1 being the latest."""
    seq = sequence(history, spec, carry=())
    lag = (F.col("lead_rows") - F.col("seq") + 1).cast("int")
    return seq.where(lag <= spec.recent_events).select(
        spec.key,
        lag.alias("lag"),
        F.col(spec.tiebreak).alias("event_id"),
        spec.event_type,
        spec.context,
        slot_text(spec.slot).alias("src"),
        _h().alias("recency_hours"),
        F.col(spec.price).alias("price"),
    )


# ------------------------------------------------------------ vocabulary


def pair_text(spec: EventSpec = DEFAULT_EVENT_SPEC) -> Column:
    return F.concat(
        F.coalesce(F.col(spec.event_type), F.lit(S.NULL_SIDE_TEXT)),
        F.lit("__"),
        F.coalesce(F.col(spec.context), F.lit(S.NULL_SIDE_TEXT)),
    )


def vocabulary_items(seq: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """(kind, value) items of every history row: type, context, pair and transition."""
    prev = F.col(f"prev_{spec.event_type}")
    cur = F.col(spec.event_type)
    items = F.array(
        F.struct(F.lit("type").alias("kind"), cur.alias("value")),
        F.struct(F.lit("context").alias("kind"), F.col(spec.context).alias("value")),
        F.struct(F.lit("pair").alias("kind"), pair_text(spec).alias("value")),
        F.struct(
            F.lit("transition").alias("kind"),
            F.when(prev.isNotNull() & cur.isNotNull(), F.concat(prev, F.lit("__"), cur)).alias("value"),
        ),
    )
    return seq.select(spec.key, F.inline(items)).where(F.col("value").isNotNull())


def vocabulary(seq: DataFrame, spec: EventSpec = DEFAULT_EVENT_SPEC) -> DataFrame:
    """Sorted distinct values per kind with their 1-based position."""
    from pyspark.sql import Window

    distinct = vocabulary_items(seq, spec).select("kind", "value").distinct()
    w = Window.partitionBy("kind").orderBy("value")
    return distinct.select("kind", "value", F.row_number().over(w).cast("int").alias("position"))


# ------------------------------------------------------------ wide matrix


def event_feature_names(vocab: dict[str, list[str]], spec: EventSpec = DEFAULT_EVENT_SPEC) -> list[str]:
    """Ordered names of the wide event block for a vocabulary."""
    return [name for name, _ in _wide_plan(vocab, spec)]


def _named_values(vocab: dict[str, list[str]], spec: EventSpec) -> tuple[list[str], ...]:
    """Types, contexts, pairs and transitions that get columns of their own."""
    kinds = ("type", "context", "pair", "transition")
    return tuple(vocab.get(k, []) if spec.combinations or k in kinds[:2] else [] for k in kinds)


def _wide_plan(vocab: dict[str, list[str]], spec: EventSpec) -> list[tuple[str, str]]:
    """(name, source) pairs in output order; source tells which aggregate fills it."""
    types, ctxs, pairs, transitions = _named_values(vocab, spec)
    plan = [
        ("event_count", "agg"),
        ("event_type_nunique", "agg"),
        ("event_ctx_nunique", "agg"),
        ("event_src_nunique", "agg"),
        ("event_recency_hours", "agg"),
        ("event_oldest_hours", "agg"),
        ("event_active_days", "agg"),
        *[(f"event_{p}_{s}", "agg") for p in ("price", "src") for s in ("mean", "std", "min", "max")],
        ("event_active_span_hours", "agg"),
        *[(f"event_{t}_entropy", "entropy") for t in ("type", "ctx", "src")],
        *[(f"last_event_{f}", "agg") for f in ("type", "ctx", "src", "price")],
        *[(f"event_lag{i}_{f}", "seq") for i in range(1, spec.recent_events + 1) for f in ("type", "ctx", "src")],
    ]
    for t in types:
        plan += [(f"event_{t}_{s}", "agg") for s in ("count", "share", "recency_hours", "price_mean")]
        plan += [(f"event_{t}_{d}d", "agg") for d in spec.day_windows]
    for c in ctxs:
        plan += [(f"event_ctx_{c}_{s}", "agg") for s in ("count", "share", "recency_hours")]
    plan += [(f"event_gap_{s}_hours", "seq") for s in ("mean", "std", "min")]
    for w in spec.hour_windows:
        plan.append((f"event_count_{w}h", "agg"))
        plan += [(f"event_{t}_{w}h", "agg") for t in types]
    for hl in spec.half_lives:
        plan.append((f"event_decay_{hl}h", "agg"))
        plan += [(f"event_{t}_decay_{hl}h", "agg") for t in types]
        plan += [(f"event_ctx_{c}_decay_{hl}h", "agg") for c in ctxs]
    for p in pairs:
        safe = p.replace("__", "_ctx_")
        plan += [(f"event_cross_{safe}_count", "agg"), (f"event_cross_{safe}_recency_hours", "agg")]
    plan += [(f"event_lag{i}_{f}", "seq") for i in range(1, spec.recent_events + 1) for f in ("recency_hours", "price")]
    plan += [(f"event_transition_{tr}_count", "seq") for tr in transitions]
    if spec.combinations:
        plan.append(("event_type_change_count", "seq"))
    return plan


def check_feature_names(names: list[str]) -> None:
    """Vocabulary values become column names; reject names equal up to case."""
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen:
            raise ValueError(f"feature names collide: {seen[low]!r} and {n!r}")
        seen[low] = n


def wide_event_features(
    history: DataFrame,
    vocab: dict[str, list[str]],
    spec: EventSpec = DEFAULT_EVENT_SPEC,
) -> DataFrame:
    """One row per lead with history and every event feature of the vocabulary.

    Three aggregates feed it: the conditional aggregate over history rows,
    the entropy counts, and the order-dependent aggregate over the sequence.
    Absent counts are NULL, not 0, as the per-category blocks define them.
    ``spec`` says which windows and combinations the block has.
    """
    plan = _wide_plan(vocab, spec)
    check_feature_names([n for n, _ in plan])
    types, ctxs, pairs, transitions = _named_values(vocab, spec)
    et, cx = F.col(spec.event_type), F.col(spec.context)
    price = F.col(spec.price)

    weighted = history.select(
        "*", *[decay_weight(_h(), hl).alias(f"_w{hl}") for hl in spec.half_lives], pair_text(spec).alias("_pair")
    )
    aggs: dict[str, Column] = {
        "event_count": F.count("*"),
        "event_type_nunique": F.size(F.collect_set(et)).cast("long"),
        "event_ctx_nunique": F.size(F.collect_set(cx)).cast("long"),
        "event_src_nunique": F.size(F.collect_set(spec.slot)).cast("long"),
        "event_recency_hours": F.min(_h()),
        "event_oldest_hours": F.max(_h()),
        "event_active_days": F.size(F.collect_set(F.to_date(spec.event_time))).cast("long"),
        "_last": _latest([spec.event_type, spec.context, spec.slot, spec.price], spec),
    }
    for c, p in ((spec.price, "price"), (spec.slot, "src")):
        aggs[f"event_{p}_mean"] = F.avg(c)
        aggs[f"event_{p}_std"] = F.stddev_samp(c)
        aggs[f"event_{p}_min"] = F.min(c)
        aggs[f"event_{p}_max"] = F.max(c)
    for t in types:
        is_t = et == F.lit(t)
        aggs[f"event_{t}_count"] = n_if(is_t)
        aggs[f"event_{t}_recency_hours"] = F.min(F.when(is_t, _h()))
        aggs[f"event_{t}_price_mean"] = F.avg(F.when(is_t, price))
        for d in spec.day_windows:
            aggs[f"event_{t}_{d}d"] = n_if(is_t & (_h() <= 24 * d))
    for c in ctxs:
        is_c = cx == F.lit(c)
        aggs[f"event_ctx_{c}_count"] = n_if(is_c)
        aggs[f"event_ctx_{c}_recency_hours"] = F.min(F.when(is_c, _h()))
    for w in spec.hour_windows:
        aggs[f"event_count_{w}h"] = n_if(_h() <= w)
        for t in types:
            aggs[f"event_{t}_{w}h"] = n_if((et == F.lit(t)) & (_h() <= w))
    for hl in spec.half_lives:
        wcol = F.col(f"_w{hl}")
        aggs[f"event_decay_{hl}h"] = F.sum(wcol)
        for t in types:
            aggs[f"event_{t}_decay_{hl}h"] = F.sum(F.when(et == F.lit(t), wcol))
        for c in ctxs:
            aggs[f"event_ctx_{c}_decay_{hl}h"] = F.sum(F.when(cx == F.lit(c), wcol))
    for p in pairs:
        safe = p.replace("__", "_ctx_")
        is_p = F.col("_pair") == F.lit(p)
        aggs[f"event_cross_{safe}_count"] = n_if(is_p)
        aggs[f"event_cross_{safe}_recency_hours"] = F.min(F.when(is_p, _h()))
    main = weighted.groupBy(spec.key).agg(*[e.alias(n) for n, e in aggs.items()])

    seq = sequence(history, spec, carry=(spec.event_type,))
    lag = F.col("lead_rows") - F.col("seq") + 1
    gap = hours_between(f"prev_{spec.event_time}", spec.event_time)
    prev = F.col(f"prev_{spec.event_type}")
    seq_aggs: dict[str, Column] = {
        "event_gap_mean_hours": F.avg(gap),
        "event_gap_std_hours": F.stddev_samp(gap),
        "event_gap_min_hours": F.min(gap),
        "event_type_change_count": F.count_if(type_change_flag(spec)).cast("long"),
    }
    for i in range(1, spec.recent_events + 1):
        at = lag == i
        seq_aggs[f"event_lag{i}_type"] = F.max(F.when(at, et))
        seq_aggs[f"event_lag{i}_ctx"] = F.max(F.when(at, cx))
        seq_aggs[f"event_lag{i}_src"] = F.max(F.when(at, slot_text(spec.slot)))
        seq_aggs[f"event_lag{i}_recency_hours"] = F.max(F.when(at, _h()))
        seq_aggs[f"event_lag{i}_price"] = F.max(F.when(at, price))
    trans_text = F.when(prev.isNotNull() & et.isNotNull(), F.concat(prev, F.lit("__"), et))
    for tr in transitions:
        seq_aggs[f"event_transition_{tr}_count"] = n_if(trans_text == F.lit(tr))
    seq_feats = seq.groupBy(spec.key).agg(*[e.alias(n) for n, e in seq_aggs.items()])

    ent = entropy(history, spec)
    joined = main.join(ent, spec.key).join(seq_feats, spec.key)
    derived = {
        "event_active_span_hours": F.col("event_oldest_hours") - F.col("event_recency_hours"),
        "last_event_type": F.col("_last")[spec.event_type],
        "last_event_ctx": F.col("_last")[spec.context],
        "last_event_src": slot_text(F.col("_last")[spec.slot]),
        "last_event_price": F.col("_last")[spec.price],
    }
    for t in types:
        derived[f"event_{t}_share"] = F.col(f"`event_{t}_count`") / F.col("event_count")
    for c in ctxs:
        derived[f"event_ctx_{c}_share"] = F.col(f"`event_ctx_{c}_count`") / F.col("event_count")
    out = [derived[n].alias(n) if n in derived else F.col(f"`{n}`").alias(n) for n, _ in plan]
    return joined.select(spec.key, *out)
