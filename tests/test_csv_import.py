"""Tables delivered as CSV become the same Parquet tables."""

import pytest

from pitlane.sources import tables
from pitlane.sources.loader import column_profile, import_csv, read_csv


def test_imported_tables_equal_the_originals(spark, small_dir, tmp_path):
    names = ("test_leads", "lead_events", "model_scores")
    for name in names:
        tables.read_declared(spark, small_dir, name).write.option("header", True).csv(f"{tmp_path}/csv/{name}.csv")
    import_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/data", names)
    for name in names:
        before, after = (tables.read_declared(spark, folder, name) for folder in (small_dir, f"{tmp_path}/data"))
        assert after.count() == before.count() > 0
        assert before.exceptAll(after).isEmpty()


@pytest.mark.parametrize("text", ["lead_id,model_seed,score\nLD1,42,0.5\n", "lead_id,model_seed,score,scored_at\nLD1,x,0.5,\n"])
def test_a_wrong_header_or_cell_raises(spark, tmp_path, text):
    (tmp_path / "model_scores.csv").write_text(text)
    with pytest.raises(Exception, match="header|MALFORMED|FAILED_READ_FILE|CSV"):
        import_csv(spark, str(tmp_path), f"{tmp_path}/data", ("model_scores",))


def test_every_cell_is_kept(spark, tmp_path):
    cells = ['LD "x" 1', 'a "quoted", cell', "two\nlines", " spaces ", "Ünïcode,", '"', "back\\slash"]
    lines = "".join('"{}",0.5\n'.format(c.replace('"', '""')) for c in cells)
    (tmp_path / "submission_candidates.csv").write_text(f'lead_id,score\n{lines}"",\n')
    rows = read_csv(spark, str(tmp_path), "submission_candidates")
    assert [r.lead_id for r in rows.collect()] == [*cells, None]
    assert [tuple(r) for r in column_profile(rows, "t").orderBy("position").collect()] == [("t", "lead_id", 1, 8, 1, 7), ("t", "score", 2, 8, 1, 1)]
