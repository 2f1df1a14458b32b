"""How filters of a corpus interact: what each removes, in every order.

Most filters judge a text by itself.  One removes repeated texts, and finds
them with radix tries: whole texts are inserted into compressed tries whose
terminals hold the smallest id seen.  Every task first builds tries over its own
rows, so that of a text with very many copies it sends on only one.  Those are
dealt out by ranges of text beginnings.  The beginnings that part two ranges
are as long as neighbouring texts require, so texts that start alike are
parted too.  One more trie for each range then settles the smallest id.

Each document ends up as the letters of the filters that it fails.  Documents
are counted by these letters, and the counts alone tell what happens in any
order of the filters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import permutations
from math import ceil
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

TRIE_BYTES = 64_000_000    # texts after which a task hands its trie on and starts a new one
RANGE_BYTES = 128_000_000  # texts of one range, about
SAMPLED_TEXTS = 20_000     # texts, about, that place the ranges; any choice gives the same result
SAMPLED_CHARS = 1_000
BATCH_ROWS = 5_000

UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

# A text in UTF-8 and its number of characters -> whether it fails.  Words are
# parted by ASCII white space.
TEXT_FILTERS: dict[str, Callable[[bytes, int], bool]] = {
    "A": lambda text, chars: len(text.split()) < 200,
    "B": lambda text, chars: 100 * len(set(words := text.split())) < 50 * len(words),
    "C": lambda text, chars: 100 * (len(text) - len(text.translate(None, UPPER_CASE))) > 3 * chars,
    "D": lambda text, chars: len(text) != len(text.translate(None, SYMBOLS)),
}
REPEATED = "E"  # the filter that removes texts which a smaller id has too


@dataclass(slots=True)
class Node:
    """A node of a compressed trie with the part of the text that leads to it."""
    label: bytes = b""
    children: dict[int, Node] = field(default_factory=dict)
    least: tuple | None = None                                    # the smallest id of this text
    failed: str = ""
    rows: dict[str, int] = field(default_factory=dict)            # groups of the rows with that id


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def terminal(root: Node, text: bytes) -> Node:
    """The node where `text` ends, made if there is none yet."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
            return child
        if not text.startswith(child.label, at):
            n = shared_length(child.label, text[at:at + len(child.label)])
            fork = Node(child.label[:n], {child.label[n]: child})
            node.children[text[at]], child.label, child = fork, child.label[n:], fork
        node, at = child, at + len(child.label)
    return node


def texts(root: Node) -> Iterator[tuple[bytes, Node]]:
    """Every inserted text with its terminal, in byte order."""
    open_nodes = [(b"", root)]
    while open_nodes:
        before, node = open_nodes.pop()
        text = before + node.label
        if node.least is not None:
            yield text, node
        open_nodes += [(text, node.children[c]) for c in sorted(node.children, reverse=True)]


def range_starts(sample: list[tuple[bytes, int]], ranges: int) -> list[bytes]:
    """Beginnings that part sampled texts (text, size) into ranges of about
    equal size, each just long enough to tell the texts beside it apart."""
    sample = sorted(dict(sample).items())
    total, before, starts = sum(size for _, size in sample), 0, []
    for (last, size), (text, _) in zip(sample, sample[1:]):
        before += size
        if before * ranges >= total * (len(starts) + 1):
            starts.append(text[:shared_length(last, text) + 1])
    return starts


def filter_failures(docs: DataFrame, filters: Mapping[str, Callable[[bytes, int], bool]] = TEXT_FILTERS,
                    repeated: str = REPEATED, key: str = "doc_id", text_col: str = "text", group: str = "lang") -> DataFrame:
    """(id, part, failed, copies): the documents of `docs` with the letters of
    the filters that each fails.  A row stands for `copies` equal ones.

    NULL texts count as empty, which fail as any other text, and NULL groups as
    the empty string.  A text is repeated if a row with a smaller id has it.
    Rows without an id come after all others, so several of them don't repeat
    each other, nor do rows that share an id.  No other column is read."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    size = F.octet_length("text") + 1
    total, count = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(total / RANGE_BYTES))
    # Equal rows count once, so that no text can fill the sample.
    sampled = F.pmod(F.xxhash64("id", "text"), F.lit(2**20)) < 2**20 * SAMPLED_TEXTS / max(count, 1)
    sample = rows.where(sampled).select(F.substring("text", 1, SAMPLED_CHARS).cast("binary").alias("text"), size.alias("size")).distinct().collect()
    starts = range_starts([(bytes(r.text), r.size) for r in sample], ranges)

    def settle(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
        """Rows whose letters are known, without a text; then one row for each
        text and group that may yet meet a smaller id, or if `last`, known too."""
        root, held, out = Node(), 0, []

        def known(own: tuple, part: str, failed: str, copies: int) -> None:
            out.append((own[1], part, failed, copies, None, None, crc32(str(own[1]).encode()) % ranges))

        def first_rows() -> Iterator[tuple]:
            for text, node in texts(root):
                for part, copies in node.rows.items():
                    yield node.least[1], part, node.failed, copies, None if last else text, None, bisect_right(starts, text)

        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out), schema)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for id_, part, failed, copies, text, chars in zip(*(c.to_pylist() for c in batch.columns[:6])):
                own = (id_ is None, id_)  # rows without an id come last
                if text is None:
                    known(own, part, failed, copies)
                    continue
                node = terminal(root, text)
                if node.least is None:
                    node.least, held = own, held + len(text)
                    node.failed = failed if last else "".join(f for f, fails in filters.items() if fails(text, chars))
                elif own < node.least:
                    for other, n in node.rows.items():
                        known(node.least, other, node.failed + repeated, n)
                    node.least, node.rows = own, {}
                elif own != node.least:
                    known(own, part, node.failed + repeated, copies)
                    continue
                node.rows[part] = node.rows.get(part, 0) + copies
                if held > TRIE_BYTES and not last:
                    for row in first_rows():
                        out.append(row)
                        if len(out) >= BATCH_ROWS:
                            yield packed()
                    root, held = Node(), 0
            if len(out) >= BATCH_ROWS:
                yield packed()
        for row in first_rows():
            out.append(row)
            if len(out) >= BATCH_ROWS:
                yield packed()
        if out:
            yield packed()

    given = rows.select("id", "part", F.lit("").alias("failed"), F.lit(1).cast("long").alias("copies"), F.col("text").cast("binary"),
                        F.char_length("text").cast("long").alias("chars"), F.lit(0).alias("range"))
    nullable = StructType([StructField(f.name, f.dataType) for f in given.schema])
    schema = to_arrow_schema(nullable)
    judged = given.mapInArrow(lambda batches: settle(batches, last=False), nullable)
    return (judged.repartitionById(ranges, F.col("range"))
            .mapInArrow(lambda batches: settle(batches, last=True), nullable).select("id", "part", "failed", "copies"))


def filter_interactions(failures: DataFrame, labels: DataFrame, filters: str = "".join(TEXT_FILTERS) + REPEATED,
                        key: str = "doc_id") -> DataFrame:
    """What each filter does at each step of every order of `filters`, for each
    part: (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley).

    `failures` come from `filter_failures`.  `labels` (key, quality, toxic) may
    lack documents; of several labels the larger counts.  shapley is what a
    filter removes in all orders together: of k filters that a document fails,
    each comes first in one k-th of the orders."""
    orders = ["".join(p) for p in permutations(filters)]
    known = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
             .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")))
    counts = (failures.join(known, "id", "left").groupBy("part", "failed")
              .agg(F.sum("copies").alias("docs"), F.sum(F.when(F.col("good"), F.col("copies")).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("toxic"), F.col("copies")).otherwise(0)).alias("toxic")))
    steps = (counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    letter, earlier = F.substr("filter_order", "step", F.lit(1)), F.substr("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", letter)
    gone = F.length(F.call_function("translate", earlier, F.col("failed"), F.lit(""))) < F.length(earlier)

    def total(condition, count: str = "docs"):
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("docs") * F.expr(f"{len(orders)} div length(failed)")).otherwise(0)).cast("long").alias("shapley"))
