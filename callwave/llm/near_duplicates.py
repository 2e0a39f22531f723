"""Near-duplicate documents by HyperMinHash sketches and an exact check.

A document is the set of its five-word shingles. Its sketch keeps, for each bucket of the hash
space, the smallest hash as a count of leading zeros and a few mantissa bits. Documents that agree in
a band of compressed registers come into one family. Within a family the sketches estimate the
similarity, corrected for registers that agree by chance, and full shingle sets confirm each link.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.components import components
from callwave.llm.exchange import row_schema
from callwave.llm.words import ends_of, mixed, sequences, slices, words
from callwave.sources.tables import read_table
from callwave.workspace import saved

BUCKETS, MANTISSA = 128, 10
BANDS, BAND_ROWS = 25, 5
#: Shingles in a slice of a family. Every slice is compared with itself and the first one.
SLICE = 50_000
#: At most so many shingles from each side meet in a task when the rest of a family is compared with all of it.
BLOCK = 2_000_000
#: Two registers of different texts agree by chance: in the zeros once in three, then in every bit.
_BY_CHANCE = 1 / 3 / 2**MANTISSA


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int = 5) -> list[np.ndarray]:
    """The distinct hashes of each text's word sequences of ``size``, A-Z in small letters; a text
    of fewer words is one sequence."""
    w = words(column, lower=True)
    full, _ = sequences(w, size)
    short = {n: sequences(w, n)[0] for n in {*w.counts[(w.counts > 0) & (w.counts < size)].tolist()}}
    return [
        np.unique(full[a : a + n - size + 1]) if n >= size else short[n][a : a + 1] if n else full[:0]
        for a, n in zip(w.first[:-1].tolist(), w.counts.tolist(), strict=True)
    ]


def registers(sets: Sequence[np.ndarray]) -> np.ndarray:
    """A row of compressed registers for each set. Buckets that a small set leaves empty take the
    value of another bucket, the same one in every set that has both alike."""
    width = 64 - BUCKETS.bit_length() + 1
    hashes = mixed(np.concatenate([np.zeros(0, np.uint64), *sets]))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full(len(sets) * BUCKETS, 1 << width, np.uint64)
    np.minimum.at(least, owner * BUCKETS + (hashes >> np.uint64(width)).astype(np.int64), hashes & np.uint64((1 << width) - 1))
    least = least.reshape(-1, BUCKETS)
    empty = least == 1 << width
    open_, filled = empty.copy(), least.copy()
    for step in np.random.default_rng(11).permutation(np.arange(1, BUCKETS)):
        other = np.arange(BUCKETS) ^ step
        take = open_ & ~empty[:, other]
        filled[take] = least[:, other][take]
        open_ &= ~take
        if not open_.any():
            break
    part, exponent = np.frexp(filled.astype(np.float64))
    return ((width + 1 - exponent) << MANTISSA | ((2 * part - 1) * (1 << MANTISSA)).astype(np.int64)).astype(np.uint16)


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    """A hash for each band of registers; equal keys mean equal registers in the same band."""
    parts = sketch[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        keys = mixed(keys + parts[:, :, i])
    return keys.view(np.int64)


def linked(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group: sets are linked if they share ``percent`` of their union.

    From each set found, the search goes on among those not yet in a group, so no pair is stored and
    a large group of copies is crossed in few steps.
    """
    sketch, sizes = registers(sets), np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
    ends, marked = ends_of(sizes), np.zeros(len(values), bool)
    group, share = np.arange(len(sets)), percent / 100
    open_ = group.copy()
    while len(open_):
        root, open_ = open_[0], open_[1:]
        found = [root]
        while found and len(open_):
            x = found.pop()
            agree = ((sketch[open_] == sketch[x]).mean(1) - _BY_CHANCE) / (1 - _BY_CHANCE)
            slack = 4 * np.sqrt(share * (1 - share) / min(BUCKETS, sizes[x]))
            like = np.flatnonzero((agree >= share - slack) & (np.minimum(sizes[open_], sizes[x]) * 100 >= percent * np.maximum(sizes[open_], sizes[x])))
            own = at[ends[x] : ends[x + 1]]
            marked[own] = True
            common = np.array([np.count_nonzero(marked[at[ends[y] : ends[y + 1]]]) for y in open_[like]], np.int64)
            marked[own] = False
            link = like[100 * common >= percent * (sizes[open_[like]] + sizes[x] - common)]
            group[open_[link]] = root
            found.extend(open_[link].tolist())
            open_ = np.delete(open_, link)
    return group


def _families(sets: DataFrame) -> DataFrame:
    """``node`` and ``family`` of the sets that share a band with another set."""
    bands = sets.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    found = components(bands.join(shared, "band").select(F.col("node").alias("a"), "b"))
    return found.select("node", F.col("root").alias("family")).union(found.select("root", "root").distinct())


def _first_tasks(texts: DataFrame) -> DataFrame:
    """Deal each family out in slices, the first slice going along with every other one."""
    own, last = F.pmod(F.xxhash64("node"), "slices").cast("int"), F.col("slices") - 1
    tasks = F.when(own == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array(own))
    return texts.select("node", "text", "family", F.lit(0).alias("i"), F.explode(tasks).alias("j"))


def _last_tasks(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Deal out the pairs of large families that no slice has covered and that could still join groups.

    These are all pairs with a text outside of the family's largest group. A group of very many copies
    has come together by now, so that it meets the few other texts in parts as large as these are.
    """
    large = texts.where("slices > 2").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = large.groupBy("family", "root").agg(F.sum("n_shingles").alias("n"))
    split = groups.groupBy("family").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("n_main"), (F.sum("n") - F.max("n")).alias("n_rest")
    ).where("n_rest > 0")
    part = F.least(F.greatest("n_rest", F.lit(SLICE)), F.lit(BLOCK))
    split = split.select("family", "main", F.ceil(F.col("n_rest") / BLOCK).cast("int").alias("rests"), F.ceil(F.col("n_main") / part).cast("int").alias("mains"))
    own = {c: F.pmod(F.xxhash64("node"), c).cast("int") for c in ("rests", "mains")}

    def task(i: Column, j: Column) -> Column:
        return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))

    with_rest = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: task(r, -1 - own["mains"]))
    with_main = F.transform(F.sequence(F.lit(1), F.col("mains")), lambda m: task(own["rests"], -m))
    among_rest = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: task(F.least(r, own["rests"]), F.greatest(r, own["rests"])))
    tasks = F.when(F.col("root") == F.col("main"), with_rest).otherwise(F.concat(with_main, among_rest))
    return large.join(split, "family").select("node", "text", "family", F.inline(tasks))


def near_duplicates(
    docs: DataFrame, keep: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns one row for each input row: the id, the columns named in ``keep``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included) and ``kept`` (whether that
    is its own id). A null or empty text has no shingles and is linked with nothing. Rows with a null
    id keep a null component, are kept and link nothing. Repeated rows get the same answer. Groups
    of copies count once. A large family is compared in parts that leave out no pair but those whose texts
    are in one group already. Further columns are ignored.
    """
    row = F.struct(id_col, *[c for c in keep if c != id_col])
    rows = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"])
            nodes = np.array([int(np.bitwise_xor.reduce(mixed(s ^ np.uint64(len(s))))) if len(s) else 0 for s in sets], np.uint64)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"], "id": batch["id"], "key": batch["key"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": nodes.view(np.int64), "bands": pa.array(list(_band_keys(registers(sets))), pa.list_(pa.int64())),
            })

    long = T.LongType()
    schema = row_schema(rows, id=rows.schema["id"].dataType, key=long, n_shingles=long, node=long, bands=T.ArrayType(long))
    sketched = saved(rows.mapInArrow(sketch, schema))
    sets = sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("id", "key", "n_shingles", "bands")).alias("first")
    ).select("node", "first.*")
    members = saved(_families(sets).join(sets.drop("bands", "id"), "node"))
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / SLICE).cast("int").alias("slices"))
    texts = saved(rows.select("key", "text").join(members.join(sizes, "family"), "key").drop("key"))

    def confirm(table: pa.Table) -> pa.Table:
        nodes, at = np.unique(table["node"].to_numpy(), return_index=True)
        group = linked(shingle_sets(table["text"].take(pa.array(at))), percent)
        far = group != np.arange(len(group))
        return pa.table({"a": nodes[far], "b": nodes[group[far]]})

    def compared(tasks: DataFrame) -> DataFrame:
        return tasks.groupBy("family", "i", "j").applyInArrow(confirm, "a long, b long")

    found = components(compared(_first_tasks(texts)))
    links = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(compared(_last_tasks(texts, found))))
    rooted = sets.select("node", "id").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    answer = sketched.join(rooted.join(least, "root").select("node", "component_id"), "node", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return answer.select("row.*", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, at a similarity of 85 percent."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)
