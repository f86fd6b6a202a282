import os

import numpy as np
import pytest
import tiktoken

from pitlane.llm import byte_bpe
from pitlane.llm.token_files import pack_ids, token_file_index, unpack_ids

from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_and_bytes_of_whole_texts(spark, odd_documents, ranks):
    direct = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    rows = byte_bpe.encoded_and_decoded(odd_documents).collect()
    want = sorted((str(i), direct.encode_ordinary(t), t.encode()) for i, t in texts)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows) == want


def test_offsets_cover_every_character_and_share_split_ones(spark, odd_documents, ranks):
    rows = byte_bpe.encode(odd_documents.where("text is not null"), ranks, ["doc_id", "text"], offsets=True)
    for row in rows.collect():
        starts, ends = np.frombuffer(row.starts, "<u4"), np.frombuffer(row.ends, "<u4")
        reach = np.maximum.accumulate(ends) if len(ends) else ends
        assert not len(row.text) or (starts[0] == 0 and ends[-1] == len(row.text))
        assert (starts[1:] <= reach[:-1]).all() and (starts <= ends).all()
    back = byte_bpe.decode(rows, ranks, ["doc_id", "text"]).collect()
    assert back and all(bytes(r.decoded).decode() == r.text for r in back)


def test_packed_blocks_give_the_ids_back():
    random = np.random.default_rng(1)
    for count in (0, 1, 255, 256, 257, 5_000):
        for ids in (random.integers(0, 50_257, count), np.full(count, 7), np.where(random.random(count) < 0.05, 2**32 - 1, 3)):
            assert unpack_ids(pack_ids(ids.astype(np.uint32)), count).tolist() == ids.tolist()


def test_token_files_hold_all_documents_in_order(spark, odd_documents, tmp_path):
    import zlib

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    documents = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    start, want = 0, []
    for row in sorted(documents.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = token_file_index(documents, f"{tmp_path}/ids", path).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == want
    assert token_file_index(odd_documents, f"{tmp_path}/all", path).count() == odd_documents.count()
    assert token_file_index(documents.limit(0), f"{tmp_path}/none", path).collect() == []
