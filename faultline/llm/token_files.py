"""Token ids of documents as checked binary records, with an offset index.

A data file is a run of records, one per document in ascending id order:

    length    8 bytes  little-endian length of the payload
    check     4 bytes  masked CRC-32 of the length bytes
    payload            doc_id (8 bytes), 1 if the id is null (1), bytes per token id (1),
                       two zero bytes, then the ids, little-endian
    check     4 bytes  masked CRC-32 of the payload
    end       1 byte   line feed

Checksums are masked (rotated and shifted by a constant), so that checksums inside a
payload don't weaken those around it. Spark's own writer commits the files, so a lost
executor leaves no half-written data and any file system that Spark knows will do. The
index is a Parquet table beside the data with each record's file and offset, which is
what a shuffled reader needs.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MASK = 0xA282EAD8
#: Records of one file; a file is read back whole, so this bounds a reader's memory.
RECORDS_PER_FILE = 2000
#: Text handed to the tokenizer at once, in bytes.
_PIECE = 2 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The record up to its line feed, which the text writer adds."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))))


def frames(data) -> Iterator[tuple[int, memoryview]]:
    """(offset, payload) of every record; raises ValueError on damage."""
    data, at = memoryview(data), 0
    while at < len(data):
        head = data[at:at + 12]
        if len(head) < 12 or struct.unpack_from("<I", head, 8)[0] != masked_crc(head[:8]):
            raise ValueError(f"damaged record length at byte {at}")
        size = struct.unpack_from("<Q", head)[0]
        payload, tail = data[at + 12:at + 12 + size], data[at + 12 + size:at + 17 + size]
        if len(tail) < 5 or struct.unpack_from("<I", tail)[0] != masked_crc(payload) or tail[4] != 10:
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += size + 17


class Encoder:
    """Encodes whole texts, tokenizing each distinct space-separated piece once.

    A byte-level tokenizer never joins a token across a space that a visible character
    follows, so the pieces can be encoded in any order, many in one string: the bytes of
    the tokens tell where each piece ends. Texts in which a space stands beside other
    white space, or which hold one of the tokenizer's added tokens, are encoded in one go.
    The ids equal those of encoding the whole.
    """

    #: Pieces remembered before all but the latest are dropped.
    LIMIT = 200_000
    #: Pieces in one string; the tokenizer needs many times a string's size.
    _JOINED = 500
    _UNEVEN = r" [\s\v\p{Z}\x{85}\x{1c}-\x{1f}]| $"

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.width = self.type.itemsize
        self.bytes = np.zeros(size, np.int64)
        for token, k in self.tokenizer.get_vocab().items():
            self.bytes[k] = len(token)  # a character stands for a byte
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([self._UNEVEN, *added])
        self.pieces = pa.array([], pa.string())
        self.ids = self._lists([], np.zeros(1, np.int64))

    def _lists(self, ids, ends: np.ndarray) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.asarray(ids, self.type)))

    def _each(self, texts: list[str]) -> pa.LargeListArray:
        found = [self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids for t in texts]
        return self._lists([i for ids in found for i in ids], np.cumsum([0, *map(len, found)]))

    def _following(self, pieces: pa.Array) -> Iterator[pa.LargeListArray]:
        """The ids of pieces that each follow a space."""
        starts = [*range(0, len(pieces), self._JOINED), len(pieces)]
        bounds = np.r_[0, np.cumsum(pc.binary_length(pieces).to_numpy() + 1)]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pieces), " ")
        for text, a, b in zip(joined, starts, starts[1:]):
            found, = self.tokenizer.encode_batch_fast([f" {text}"], add_special_tokens=False)
            ids = np.array(found.ids, self.type)
            reached = np.r_[0, np.cumsum(self.bytes[ids])]
            stops = bounds[a:b + 1] - bounds[a]
            ends = np.searchsorted(reached, stops)
            if reached[-1] != stops[-1] or (reached[ends] != stops).any():
                raise ValueError("the tokenizer isn't byte-level: its tokens don't end where words do")
            yield self._lists(ids, ends)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where ``ids`` has each of these distinct pieces; new ones are added."""
        if len(self.pieces) > self.LIMIT:
            kept = pc.is_in(self.pieces, value_set=pieces)
            self.pieces, self.ids = self.pieces.filter(kept), self.ids.filter(kept)
        known = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(known.is_null())
        places = known.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self.pieces), len(self.pieces) + len(new))
        self.ids = pa.concat_arrays([self.ids, *self._following(new)])
        self.pieces = pa.concat_arrays([self.pieces, new])
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.whole)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        starts -= starts[0]
        pieces = split.flatten()
        first = np.zeros(len(pieces), bool)
        first[starts[:-1]] = True
        coded = pieces.filter(pa.array(~first)).dictionary_encode()
        places = np.empty(len(pieces), np.int64)
        places[~first] = self._places(coded.dictionary)[coded.indices.to_numpy()]
        # A text's first piece follows no space; a text encoded whole is one such piece.
        opening = pc.if_else(whole, texts, pieces.filter(pa.array(first))).dictionary_encode()
        places[first] = len(self.ids) + opening.indices.to_numpy()
        found = pa.concat_arrays([self.ids, self._each(opening.dictionary.to_pylist())]).take(pa.array(places))
        ids, cuts = found.flatten().to_numpy(), found.offsets.to_numpy()[starts]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def slices(batch: pa.RecordBatch, column: str, size: int = _PIECE) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose ``column`` holds about ``size`` bytes each."""
    sums = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker: loading it takes long."""
    return Encoder(tokenizer)


def _frame_rows(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _encoder(tokenizer)
            end = np.array([end_id], encoder.type)
            for part in slices(batch, "text"):
                rows = zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array(
                    [frame(struct.pack("<qBBH", d or 0, d is None, encoder.width, 0) + ids.tobytes() + end.tobytes())
                     for d, ids in rows], pa.binary())], ["value"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write every document's ids, with ``end_id`` after each, to ``path``/data and index them.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Null and empty texts
    give a record with only the end id. Repeated rows give a record each; a null id sorts first.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(_frame_rows(tokenizer, end_id), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(f"{path}/data"))
    index_token_files(docs.sparkSession, path).write.parquet(f"{path}/index")


def _record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file", "record", "doc_id", "offset", "length", "n_tokens", "before", "ids_crc32"]
    kinds = [pa.string(), *[pa.int64()] * 7]
    for batch in batches:
        for k in range(batch.num_rows):
            name, before, rows = batch.column("path")[k].as_py(), 0, []
            for record, (offset, payload) in enumerate(frames(batch.column("content")[k].as_buffer())):
                doc_id, null, width, _ = struct.unpack_from("<qBBH", payload)
                ids = np.frombuffer(payload, f"<u{width}", offset=12)
                rows.append((name, record, None if null else doc_id, offset, len(payload) + 17, len(ids), before,
                             zlib.crc32(ids.astype("<u4"))))
                before += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, kinds)], names)


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the data files back, verify every checksum and list their records.

    Returns file, record (its number in the file), doc_id, offset and length in bytes,
    n_tokens, before (ids earlier in the file) and ids_crc32 (of the ids as unsigned
    32-bit values).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data")
    return files.select("path", "content").mapInArrow(
        _record_rows, "file string, record long, doc_id long, offset long, length long, n_tokens long, "
                      "before long, ids_crc32 long")


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The written index with ``start``: ids of all records before, over all files in order."""
    index = spark.read.parquet(f"{path}/index")
    place = [F.regexp_extract("file", p, 1).cast("long") for p in (r"part-(\d+)", r"-c(\d+)")]
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))  # one row per file
             .select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("earlier")))
    return index.join(files, "file").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier", "before")
