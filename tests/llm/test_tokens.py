import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ovenhouse.llm.packing import balance, pack_documents
from ovenhouse.llm.token_files import from_bytes, read_range, read_token_files, to_bytes, write_token_files
from ovenhouse.llm.token_ids import encode_column, tokenizer_file
from tests.llm.texts import SCHEMA, documents, odd_texts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(name, texts, end, special_tokens=False):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = not special_tokens
    return [[*e.ids, end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_tokenizer_on_odd_characters(name):
    r = random.Random(1)
    parts = [" ", "  ", "\n", "\r\n", "\t", " ", "　", "\u0085", "\x1c", "a", "B", "é", "×", "'s", "'", "12", "!", "..", "́", "日本", "<|endoftext|>", "İ"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 20))) for _ in range(4000)]
    for special in (False, True):
        found = [ids.tolist() for _, ids in encode_column(pa.array(texts), tokenizer_file(name), 0, special)]
        assert found == plain_ids(name, texts, 0, special)


def test_every_id_lies_in_one_full_sequence(spark):
    texts = odd_texts()
    docs = documents(spark, texts).union(spark.createDataFrame([(None, "no id", "x", 1)], SCHEMA))
    rows = pack_documents(docs, tokenizer_file(FILES[1]), 2, capacity=256).collect()
    expected = dict(zip([*range(len(texts)), None], plain_ids(FILES[1], [*texts, "no id"], 2), strict=True))
    for doc, ids in expected.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        size = sum(r.length for r in own)
        assert size == 256 or size < 256 and size & (size - 1) == 0


def test_differencing_balances_windows():
    r = random.Random(2)
    sizes = [r.randint(1, 4000) for _ in range(300)]
    loads = np.bincount(balance(sizes, 40), weights=sizes, minlength=40)
    assert loads.sum() == sum(sizes) and loads.max() - loads.min() < 0.01 * loads.mean()
    assert sorted(balance([5, 4], 3)) == [0, 1]


def test_token_files_return_all_ids_in_order(spark):
    texts = odd_texts()
    folder = f"{tempfile.mkdtemp(prefix='run-')}/tokens"
    write_token_files(documents(spark, texts).repartition(3), folder, tokenizer_file(FILES[0]), 0)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    expected = plain_ids(FILES[0], texts, 0)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()


def test_blocks_keep_outliers_and_any_range():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 300, 5000).astype(np.uint32)
    ids[rng.integers(0, 5000, 40)] = rng.integers(0, 2**32, 40, dtype=np.uint64).astype(np.uint32)
    ids[1024:2048] = 9
    parts = from_bytes(to_bytes([None, 4], [ids[:10], ids[10:]]))
    assert parts["width"].max() <= 9 and len(parts["patch_at"]) > 0
    for a, b in ((0, 5000), (1000, 1030), (4999, 5000), (7, 7)):
        assert (read_range(parts, a, b) == ids[a:b]).all()
