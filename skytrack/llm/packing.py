"""Pack tokenised documents into training sequences of fixed capacity.

Documents become token ids followed by an end token. Only documents longer than a
sequence are cut, into full pieces and a rest. Which pieces share a sequence is planned on
the counts per length (``packing_plan``); every piece then finds its sequence and offset
by its rank among the pieces of its length. No task sees more than its own pieces.

Null texts count as empty and become the end token alone. Repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.llm.packing_plan import plan_packing
from skytrack.llm.words import utf8
from skytrack.session import stored
from skytrack.tables import read_table

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 300_000
RANKED_TOGETHER = 4096  # pieces of one length that a window ranks, about

_tokenizers: dict[int, "WordTokens"] = {}
_TAILS = b".,;:!?#$%&*|()[]-+=<>/"


class WordTokens:
    """Token ids of words, as little-endian 32-bit bytes, remembered between batches.

    For tokenizers that drop white space and never join over it, a text's ids are those of
    its words in a row. Words differ far less often than they occur, so most are looked up.
    A word of letters and trailing ASCII punctuation is split once more, at that border.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _split(self, text: bytes) -> list[bytes]:
        """Words in lower case, but for those that would then read as one of the added tokens."""
        lower = text.lower()
        if not any(t in lower for t in self.added):
            return lower.split()
        return [w if any(t in low for t in self.added) else low for w in text.split() for low in [w.lower()]]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[bytes], into: dict[bytes, bytes]) -> None:
        """Letters-only words are encoded many at a time: each ends with its only word-end token."""
        plain = [w for w in words if w.decode().isalpha()]
        for at in range(0, len(plain), 500):
            some = plain[at:at + 500]
            ids = self._encode(b" ".join(some).decode())
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some) and cuts[-1] == len(ids):
                raw, first = ids.tobytes(), 0
                for w, end in zip(some, (4 * cuts).tolist()):
                    into[w] = raw[first:end]
                    first = end
        for w in words:
            if w not in into:
                into[w] = self._encode(w.decode()).tobytes()

    def texts(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text; words are separated by ASCII white space."""
        split = [self._split(t) for t in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if new:
            stems = {}
            for w in new:
                stem = w.rstrip(_TAILS)
                if stem != w and stem.decode().isalpha():
                    stems[w] = stem, w[len(stem):]
            parts = {p for pair in stems.values() for p in pair}.union(w for w in new if w not in stems)
            fresh: dict[bytes, bytes] = {}
            self._learn([p for p in parts if p not in self.known], fresh)
            for w, (stem, tail) in stems.items():
                fresh[w] = (fresh.get(stem) or self.known[stem]) + (fresh.get(tail) or self.known[tail])
            if len(self.known) + len(fresh) > CACHED_WORDS:  # keep what these texts use
                self.known = {w: self.known[w] for w in words.difference(new)}
            self.known.update(fresh)
        known = self.known
        yield from (b"".join([known[w] for w in words]) for words in split)


def _tokenizer(definition: str) -> WordTokens:
    key = hash(definition)
    if key not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _tokenizers[key] = WordTokens(definition)
    return _tokenizers[key]


def token_pieces(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID, with_tokens: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` token ids: doc_id, piece, start, length, ids_crc32[, tokens]."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file
    end = np.array([end_id], np.uint32).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "tokens"][:5 + with_tokens]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows = []
                for i, ids in zip(some.column(0).to_pylist(), encoder.texts(utf8(some.column(1)))):
                    ids += end
                    for k, first in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[first:first + 4 * capacity]
                        rows.append((i, k, first // 4, len(piece) // 4, zlib.crc32(piece), piece)[:len(names)])
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                     F.col(f"`{text_col}`").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long"
                           + ", tokens binary" * with_tokens)


def _places(rules: np.ndarray):
    """Sequence and offset of each piece, from its length and rank."""
    keys = rules[:, 0] << 44 | rules[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            rule = rules[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            columns = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(rule[:, 3] + rank - rule[:, 1]), pa.array(rule[:, 4])],
                names=[*columns, "sequence_id", "offset"])
    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``; few sequences, no gaps."""
    pieces = stored(pieces, "pieces")
    # Any length may be that of most pieces, so the number of buckets grows with all of them.
    buckets = pieces.count() // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (pieces.join(before.drop("n"), ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.row_number().over(order) - 1)
              .select(*[c for c in pieces.columns if c != "bucket"], "rank"))
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(_places(plan_packing(counts, capacity)), schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents"), default_tokenizer()))
