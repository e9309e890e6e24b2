"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least the threshold. The join is exact and runs in four steps:

1. **Inverted lists.** Documents are read in batches. Each batch sends its distinct
   shingle hashes, once each with a count, to the bucket that owns them. The bucket adds
   up document frequencies and answers only for shingles that another document holds
   too. A shingle that most documents share costs one entry per batch.
2. **Prefixes.** With a document's shingles in order of rising frequency, two linked
   documents share one of the first n - ceil(t n) + 1. Documents whose prefix holds only
   shingles of their own have no partner. The others fall into clusters that share
   prefix shingles.
3. **T-occurrence search.** Clusters are searched in bounded blocks. For each document
   the short inverted lists are merged and its longest lists are only probed by binary
   search for documents that can still reach the required overlap (DivideSkip). Blocks
   report a spanning forest of the links, never all pairs of a group.
4. **Components** of the links. Documents with equal sets are one node throughout.

A cluster too large for one block is cut into several. Some of its documents, the
pilots, join every block and tie the blocks' groups together; every document that is
still outside the cluster's main group is then searched against all blocks.

Rows with null or empty text have an empty set and link with nothing. Rows that repeat an
id are versions of one document. Rows without an id get a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.words import Words, chunks, distinct_per_text, mix, utf8
from skytrack.operators.graph import connected_components
from skytrack.session import stored
from skytrack.tables import read_table

BATCH_SHINGLES = 2_000_000
BLOCK_SHINGLES = 2_000_000
BUCKET_BYTES = 8 << 20  # text of the corpus per bucket of inverted lists
PILOTS = 64

_POSTINGS = "bucket int, batch long, head binary, body binary"
_SETS = "id long, n long, set_hi long, set_lo long, shared binary"


def _rows(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=[c.split()[0] for c in schema.split(", ")])


def _binary(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[first[1:]] - total[first[:-1]]


def _inverted_lists(bits: int):
    """Batches of documents -> their distinct shingle hashes, by bucket, and one header row.

    The header keeps who owns each hash, in hash order, so that answers need not name
    documents.
    """
    def flush(seq: int, ids: list, hashes: list, counts: list) -> pa.RecordBatch:
        sizes = np.concatenate(counts)
        every = np.concatenate(hashes)
        first = np.concatenate(([0], np.cumsum(sizes)))
        heads = np.stack([np.concatenate(ids), sizes, _sums(mix(every), first).view(np.int64),
                          _sums(mix(every ^ np.uint64(0x5851F42D4C957F2D)), first).view(np.int64)])
        keys = every >> np.uint64(32 - bits)
        order = np.argsort(keys)
        keys, owners = keys[order], np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        runs = np.diff(np.append(starts, len(keys)))
        keys = keys[starts]
        cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        used = np.flatnonzero(np.diff(cuts))
        batch = (TaskContext.get().partitionId() << 32) | seq
        parts = [(cuts[b], cuts[b + 1]) for b in used]
        return _rows(
            _POSTINGS, pa.array(np.append(used, -1 - hash((batch >> 32, seq)) % (1 << bits)).astype(np.int32)),
            pa.array(np.full(len(used) + 1, batch)),
            _binary([keys[a:b].astype(np.uint32) for a, b in parts] + [heads]),
            _binary([np.minimum(runs[a:b], 65535).astype(np.uint16) for a, b in parts]
                    + [np.concatenate((owners.view(np.uint8), np.packbits(new)))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq, ids, hashes, counts, held, docs = 0, [], [], [], 0, 0
        for batch in batches:
            for at, part in chunks(utf8(batch.column(1))):
                runs, first = distinct_per_text(*Words(part, lower=True).shingles())
                if docs and (docs + len(part) > 65535 or held + len(runs) > BATCH_SHINGLES):
                    yield flush(seq, ids, hashes, counts)
                    seq, ids, hashes, counts, held, docs = seq + 1, [], [], [], 0, 0
                ids.append(batch.column(0).slice(at, len(part)).to_numpy())
                hashes.append(runs)
                counts.append(np.diff(first))
                held, docs = held + len(runs), docs + len(part)
        if docs:
            yield flush(seq, ids, hashes, counts)

    return run


def _frequencies(table: pa.Table) -> pa.Table:
    """One bucket: tell each batch which of its hashes other documents hold, and how many do."""
    if table["bucket"][0].as_py() < 0:
        return table
    batches = table["batch"].to_pylist()
    keys = [np.frombuffer(k, np.uint32) for k in table["head"].to_pylist()]
    runs = [np.frombuffer(k, np.uint16) for k in table["body"].to_pylist()]
    values, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, np.concatenate(runs), minlength=len(values))[where]
    heads, bodies, at = [], [], 0
    for k in keys:
        f = total[at:at + len(k)]
        at += len(k)
        heads.append(np.packbits(f > 1))
        level = np.round(8 * np.log2(f[f > 1])).astype(np.uint8)
        bodies.append(np.concatenate((np.array([len(k)], np.uint32).view(np.uint8),
                                      k[f > 1].view(np.uint8), level)))
    return pa.table([table["bucket"], pa.array(batches, pa.int64()), _binary(heads), _binary(bodies)],
                    names=["bucket", "batch", "head", "body"])


def _sets(table: pa.Table) -> pa.Table:
    """One batch: each document's shared shingles, rarest first, from the buckets' answers."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("bucket", "head", "body"))))
    (_, head, owned), answers = rows[0], rows[1:]
    ids, sizes, hi, lo = np.frombuffer(head, np.int64).reshape(4, -1)
    n = int(sizes.sum())
    owners = np.frombuffer(owned, np.uint16, n)
    run_of = np.cumsum(np.unpackbits(np.frombuffer(owned, np.uint8, offset=2 * n), count=n)) - 1
    shared, keys, levels = [np.zeros(0, bool)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for bucket, mask, body in answers:
        count = int(np.frombuffer(body, np.uint32, 1)[0])
        shared.append(np.unpackbits(np.frombuffer(mask, np.uint8), count=count).astype(bool))
        k = (len(body) - 4) // 5
        keys.append(np.frombuffer(body, np.uint32, k, 4).astype(np.int64) | (bucket << 32))
        levels.append(np.frombuffer(body, np.uint8, k, 4 + 4 * k))
    shared = np.concatenate(shared)
    pick = shared[run_of] if n else np.zeros(0, bool)
    at = (np.cumsum(shared) - 1)[run_of[pick]] if n else np.zeros(0, np.int64)
    keys, levels, owners = np.concatenate(keys)[at], np.concatenate(levels)[at], owners[pick]
    order = np.lexsort((keys, levels, owners))
    keys, cuts = keys[order], np.searchsorted(owners[order], np.arange(len(ids) + 1))
    return pa.table([pa.array(x) for x in (ids, sizes, hi, lo)]
                    + [_binary([keys[a:b] for a, b in zip(cuts[:-1], cuts[1:])])],
                    names=[c.split()[0] for c in _SETS.split(", ")])


def shingle_sets(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, set size, a 128-bit set fingerprint and the shingles other rows hold too."""
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                     F.col(f"`{text_col}`").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A bucket of inverted lists stays the same size on larger input, and so do its chance collisions.
    bits = max(6, int(total // BUCKET_BYTES).bit_length())
    lists = docs.where("id is not null").mapInArrow(_inverted_lists(bits), _POSTINGS)
    answers = lists.groupBy("bucket").applyInArrow(_frequencies, _POSTINGS)
    return answers.groupBy("batch").applyInArrow(_sets, _SETS)


def _set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many distinct shingles each text has."""
    for batch in batches:
        for _, part in chunks(utf8(batch.column(0))):
            _, first = distinct_per_text(*Words(part, lower=True).shingles())
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(first).astype(np.int64))], names=["n_shingles"])


def _prefix_keys(percent: int):
    """(id, key) for the shared shingles in each document's prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for i, n, shared in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "shared"))):
                alone = n - len(shared) // 8
                take = n - -(-percent * n // 100) + 1 - alone
                if take > 0:
                    out.append(np.frombuffer(shared, np.int64)[:take])
                    ids.append(np.full(len(out[-1]), i))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(out))],
                                                 names=["id", "key"])
    return run


class _Groups:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def overlapping(query: np.ndarray, need: int, lists: list[np.ndarray], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents on at least ``need`` of the query's inverted lists, and on how many.

    DivideSkip: a document on ``need`` lists is on need - L of the short ones when L
    lists are long, so only the short lists are merged and the L longest are probed for
    the documents that can still make it.
    """
    lists = sorted((lists[k] for k in query), key=len)
    longest = len(lists[-1]) if lists else 0
    n_long = min(len(lists), need - 1, int(need / (0.1 * np.log2(longest + 2) + 1)))
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    counts = np.bincount(np.concatenate(short), minlength=n_docs) if short else np.zeros(n_docs, np.int64)
    found = np.flatnonzero(counts >= max(1, need - n_long))
    counts = counts[found]
    for i, docs in enumerate(long):
        at = np.searchsorted(docs, found)
        counts = counts + (docs[np.minimum(at, len(docs) - 1)] == found)
        able = counts >= need - (len(long) - 1 - i)
        found, counts = found[able], counts[able]
    return found, counts


def _search_block(percent: int):
    """Links inside one block: for each searching row, the documents that reach the overlap."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "ascending"), ("id", "ascending")])
        ids, sizes = table["id"].to_numpy(), table["n"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(x, np.int64) for x in table["shared"].to_pylist()]
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
        _, keys = np.unique(np.concatenate(sets), return_inverse=True)
        cuts = np.cumsum([len(x) for x in sets])[:-1]
        queries = np.split(keys, cuts)
        order = np.argsort(keys, kind="stable")
        lists = np.split(owners[order], np.cumsum(np.bincount(keys))[:-1])
        groups, links = _Groups(len(ids)), []
        for q in np.flatnonzero(asks):
            n = int(sizes[q])
            found, overlap = overlapping(queries[q], -(-percent * n // 100), lists, len(ids))
            linked = found[100 * overlap >= percent * (n + sizes[found] - overlap)]
            links += [(ids[q], ids[j]) for j in linked.tolist() if j != q and groups.join(int(q), j)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})
    return run


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    found = blocks.groupBy("cluster", "block").applyInArrow(_search_block(percent), "a long, b long")
    return stored(found, "links")


def _cluster_links(sets: DataFrame, clusters: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Search every cluster; large ones in several blocks tied together by pilots."""
    weighed = (sets.join(clusters.select(F.col("node").alias("id"), "component"), "id")
               .withColumn("w", F.length("shared") / 8 + 1))
    totals = weighed.groupBy("component").agg(F.ceil(F.sum("w") / block_shingles).cast("int").alias("blocks"),
                                              F.sum("w").alias("total"))
    totals = stored(totals, "clusters")
    # Small clusters share blocks; documents of different clusters cannot link.
    small = totals.where("blocks = 1").agg(F.sum("total")).first()[0] or 0
    shared_blocks = int(2 * small // block_shingles) + 1
    rows = stored(weighed.join(totals, "component"), "cluster-sets")
    columns = ["id", "n", "shared", "asks"]
    single = rows.where("blocks = 1").select(
        F.pmod(F.xxhash64("component"), F.lit(shared_blocks)).alias("cluster"), F.lit(0).alias("block"),
        "id", "n", "shared", F.lit(True).alias("asks"))
    if totals.where("blocks > 1").isEmpty():
        return _links(single, percent)

    large = rows.where("blocks > 1").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    at_home = large.select((-1 - F.col("component")).alias("cluster"), F.col("own").alias("block"), *columns[:3],
                           F.lit(True).alias("asks"))

    def elsewhere(some: DataFrame) -> DataFrame:
        return (some.select((-1 - F.col("component")).alias("cluster"), every, "own", *columns[:3])
                .where("block != own").select("cluster", "block", *columns[:3], F.lit(True).alias("asks")))

    share = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("total") / block_shingles * 1000)) < PILOTS
    links = _links(single.union(at_home).union(elsewhere(large.where(share))), percent)
    groups = connected_components(links)
    grouped = (large.join(groups.select(F.col("node").alias("id"), F.col("component").alias("found")), "id", "left")
               .withColumn("found", F.coalesce("found", "id")))
    main = (grouped.groupBy("component", "found").count()
            .groupBy("component").agg(F.max(F.struct("count", "found")).getField("found").alias("main")))
    outside = grouped.join(main, "component").where("found != main").select(large.columns)
    rest = (at_home.join(outside.select("id"), "id", "left_anti").select(at_home.columns)
            .withColumn("asks", F.lit(False)))
    outside_home = at_home.join(outside.select("id"), "id", "left_semi").select(at_home.columns)
    return links.union(_links(rest.union(outside_home).union(elsewhere(outside)), percent))


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 75, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id its links reach."""
    sets = stored(shingle_sets(df, id_col, text_col), "sets")
    nodes = sets.where("n > 0").groupBy("set_hi", "set_lo").agg(F.min("id").alias("id"))
    able = sets.where(F.length("shared") / 8 * 100 >= percent * F.col("n")).where("n > 0")
    # Equal sets are searched once, as the row with the smallest id.
    able = stored(able.join(nodes.select("id", "set_hi", "set_lo"), ["id", "set_hi", "set_lo"], "left_semi")
                  .dropDuplicates(["id", "set_hi", "set_lo"]).select("id", "n", "shared"), "able")
    keys = able.mapInArrow(_prefix_keys(percent), "id long, key long")
    hubs = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("top > b")
    edges = keys.join(hubs, "key").select(F.col("id").alias("a"), "b").where("a > b").distinct()
    links = _cluster_links(able, connected_components(edges), percent, block_shingles)
    found = connected_components(links)
    classes = (nodes.join(found.select(F.col("node").alias("id"), "component"), "id", "left")
               .select("set_hi", "set_lo", F.coalesce("component", "id").alias("component")))
    with_id = (sets.select("id", "n", "set_hi", "set_lo").join(classes, ["set_hi", "set_lo"], "left")
               .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                       F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
    without_id = (df.where(F.col(f"`{id_col}`").cast("long").isNull()).select(F.col(f"`{text_col}`").cast("string"))
                  .mapInArrow(_set_sizes, "n_shingles long"))
    no_id = F.lit(None).cast("long")
    return with_id.union(without_id.select(no_id.alias("doc_id"), "n_shingles", no_id.alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
