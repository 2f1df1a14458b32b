"""Reply trees as formatted conversations with a loss mask.

A thread of messages is a tree: a message may have several replies.  Every
path from its root to a leaf is one possible conversation.  Paths are found by
joining the table of ancestors with itself, which doubles the distance covered
each time, so a thread of n turns takes log2(n) joins.  Branches are ranked by
score, and each chosen one is written out as one conversation:

    <turn user>
    text</turn>
    <turn assistant>
    text</turn>

Control strings inside texts get a backslash after their "<" (`<\\turn`), and
those that already have backslashes one more, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.session import ensure_checkpoint_dir

END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<(\\\\*)(/?turn)", "<\\\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "<\\\\(\\\\*)(/?turn)", "<$1$2")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every (tree, leaf) with its messages: (tree, leaf, id, up), up counting
    replies from the leaf.  `messages` has (tree, id, parent), tree never NULL; a parent that
    is NULL or missing from the tree makes a root.  Messages that reply to
    themselves in a circle have no root and are left out."""
    ensure_checkpoint_dir(messages.sparkSession)
    own = messages.select("tree", "id")
    replied = messages.select("tree", F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
    sizes = messages.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    jumps = (messages.where("parent IS NOT NULL").select("tree", "id", F.col("parent").alias("to"))
             .join(own.select("tree", F.col("id").alias("to")), ["tree", "to"], "left_semi")
             .join(sizes, "tree")).checkpoint()
    paths = own.join(replied, ["tree", "id"], "left_anti").select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("up"))
    step = 1
    while not jumps.isEmpty():
        on = jumps.select("tree", "id", "to")
        further = paths.join(on, ["tree", "id"]).select("tree", "leaf", F.col("to").alias("id"), (F.col("up") + step).alias("up"))
        paths = paths.unionByName(further).checkpoint()
        step *= 2
        # A jump as long as its tree has messages runs in a circle.
        jumps = (jumps.where(F.col("size") > step).join(on.select("tree", F.col("id").alias("to"), F.col("to").alias("next")), ["tree", "to"])
                 .select("tree", "id", F.col("next").alias("to"), "size")).checkpoint()
    return paths


def format_conversations(messages: DataFrame, tree: str = "tree", message: str = "id", parent: str = "parent",
                         role: str = "role", text: str = "text", score: str | None = None, branches: int | None = None,
                         learned_role: str = "assistant") -> DataFrame:
    """The `branches` best paths of every tree (all by default) as formatted
    conversations: (tree, leaf, branch, formatted, loss_spans).

    A path's score is the mean `score` of its messages, NULL counting 0; ties
    go to the smaller leaf.  loss_spans lists (start, length), in characters
    from 0, of the texts of `learned_role`.  NULL texts and roles are as
    empty.  Rows with a NULL tree form one tree.  Message ids must be unique
    within their tree.  Other columns are not read."""
    # Inside a struct, NULL equals NULL in joins.
    rows = messages.select(F.struct(F.col(tree).alias("name")).alias("tree"), F.col(message).alias("id"), F.col(parent).alias("parent"),
                           F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
                           (F.coalesce(score, F.lit(0)) if score else F.lit(0)).cast("double").alias("score"))
    paths = reply_paths(rows)
    if branches is not None:
        scored = paths.join(rows.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
        best = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
        chosen = scored.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
        paths = paths.join(chosen.select("tree", "leaf", "branch"), ["tree", "leaf"])
    else:
        paths = paths.withColumn("branch", F.lit(None).cast("int"))
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    turns = (paths.join(rows.select("tree", "id", head.alias("head"), escape(F.col("text")).alias("body"),
                                    (F.col("role") == learned_role).alias("learned")), ["tree", "id"])
             .withColumn("piece", F.concat("head", "body", F.lit(END))))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("learned"), F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    return (turns.withColumn("span", span).groupBy("tree", "leaf", "branch")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "piece", "span"))).alias("turns"))
            .select(F.col("tree.name").alias("tree"), "leaf", "branch", F.array_join(F.col("turns.piece"), "").alias("formatted"),
                    F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, "^<turn ([^>]*)>\n", 1)).alias("role"),
        unescape(F.regexp_replace(piece, "^<turn [^>]*>\n", "")).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), each turn replying to
    the one before, and state what the formatted output holds when read back:
    number and SHA-256 of the turns, length and SHA-256 of the text to learn
    from, and the output's length.  Turns that share a number follow each
    other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = (conversations.withColumn("id", F.row_number().over(order))
                .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)))
    out = format_conversations(messages, tree="conv_id")
    turns = read_turns(F.col("formatted"))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (out.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"),
                       learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
