import hashlib
import base64
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from faultline.llm import token_files, warc
from faultline.llm.common import tokenizer_file

from .conftest import ODD


def test_token_records_equal_the_tokenizer(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(odd, str(tmp_path / "t"), path)
    found = sorted(token_files.token_offsets(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = sorted(ODD, key=lambda r: (r[0] is not None, r[0]))
    assert [r.doc_id for r in found] == [i for i, _ in expected]
    for row, (_, text) in zip(found, expected):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


class Counted:
    """A tokenizer that counts the strings it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.strings = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.strings += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_rare_words_are_tokenized_many_at_once():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    # Made-up words, each there once, and a text that names a token.
    texts = [" ".join(f"wörd{k}x{k * 7919}." for k in range(3000)), "a\n <|endoftext|> b", None]
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder.tokenizer = Counted(encoder.tokenizer)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert encoder.tokenizer.strings < 30


def test_remembered_words_take_little_memory():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    text = pa.array([" ".join(f"w{k}" for k in range(50_000))])  # made-up words
    tracemalloc.start()
    encoder.encode(text)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 50_000 * 40


def test_damaged_records_are_refused():
    record = token_files.frame(b"payload") + b"\n"
    assert [bytes(p) for _, p in token_files.frames(record * 2)] == [b"payload"] * 2
    for k in range(len(record)):
        with pytest.raises(ValueError):
            list(token_files.frames(record[:k] + bytes([record[k] ^ 1]) + record[k + 1:]))


def test_archived_pages_come_back_whole(spark, tmp_path):
    # Made-up pages: equal payloads, line breaks at the ends, no payload, no url.
    pages = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, "\r\n\r\nWARC/1.1\r\n\r\n"),
             (4, "http://a/4", None), (5, "http://a/ 5", "é" * 100_000)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = warc.captures(warc.read_warc(spark, str(tmp_path / "w"))).collect()
    found = {int(r.metadata[0].payload.split()[1]): r for r in rows}
    assert sorted(found) == [1, 2, 3, 4, 5] and all(len(r.requests) == 1 for r in rows)
    assert found[1].record_type == "revisit" and found[1].refers_to == found[2].record_id
    for page_id, _, html in pages[1:]:
        data = (html or "").encode()
        assert bytes(found[page_id].payload) == data
        assert found[page_id].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
