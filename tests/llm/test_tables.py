"""Arrow batches of rows whose size varies."""

import pyarrow as pa

from pitlane.llm.tables import light_batches


def test_a_batch_ends_once_its_values_are_heavy():
    schema = pa.schema([("k", pa.int64()), ("shingles", pa.binary())])
    sizes = [10, 0, 95, 5, 300, 1, 1]
    batches = list(light_batches(({"k": k, "shingles": b"x" * size} for k, size in enumerate(sizes)), "shingles", schema, most_bytes=100))
    assert [b.column("k").to_pylist() for b in batches] == [[0, 1, 2], [3, 4], [5, 6]]
    assert [len(v) for b in batches for v in b.column("shingles").to_pylist()] == sizes
