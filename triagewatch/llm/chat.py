"""Chat transcripts for training, from trees of messages and their replies.

A message can have several replies, so a tree holds many conversations, one for each
way from its first message to one without replies. Self-joins follow replies upwards,
over twice as many messages each time, so long conversations take few joins. Of each
tree the conversations with the best mean score are formatted.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``, and another
line break. In texts, ``<|`` gets a backslash between its characters (one more if some
are there), so that no text can pretend to end a turn, and can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from triagewatch.session import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
#: Conversations to take from each tree.
BRANCHES = 1


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _replace_all(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


#: Roles stand on one line and hold no markers.
_ROLE = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def replies_by_turn(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of plain conversations, each a reply to the one before.

    Takes rows with ``role`` and ``text`` and returns ``id``, ``parent``, ``role``,
    ``text`` and ``score`` (0). Rows with the same turn follow each other by role and
    text, a missing turn comes first, and rows without a conversation make up one.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    at = F.row_number().over(order)
    rows = conversations.select(F.col(conversation).alias("conversation"), at.alias("at"), "role", "text")
    return rows.select(
        F.struct("conversation", "at").alias("id"),
        F.when(F.col("at") > 1, F.struct("conversation", (F.col("at") - 1).alias("at"))).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Steps upwards over 1, 2, 4, ... messages, and each message's whole way to the first one of its tree.

    Both have ``id``, ``up`` (where it leads; null at the end of a way), ``top`` (the last
    message passed), ``score`` (their sum) and ``steps``. Messages whose way is known stay out
    of later joins, so one long conversation doesn't set all others in motion again.
    """
    known = messages.select(F.col("id").alias("up"))
    rows = materialize(
        messages.select("id", F.col("parent").alias("up"), F.col("id").alias("top"), F.coalesce("score", F.lit(0.0)).alias("score"))
        .join(known.withColumn("found", F.lit(True)), "up", "left")
        .select("id", F.when(F.col("found"), F.col("up")).alias("up"), "top", "score", F.lit(1).cast("long").alias("steps")))
    most, steps, ways = rows.count(), [rows.where("up is not null")], rows.where("up is null")
    while steps[-1].head(1) and 2 ** (len(steps) - 1) < most:
        low, high = steps[-1].alias("low"), steps[-1].unionByName(ways).alias("high")
        rows = materialize(low.join(high, F.col("low.up") == F.col("high.id")).select(
            "low.id", "high.up", "high.top", (F.col("low.score") + F.col("high.score")).alias("score"),
            (F.col("low.steps") + F.col("high.steps")).alias("steps")))
        steps.append(rows.where("up is not null"))
        ways = ways.unionByName(rows.where("up is null"))
    return steps, ways


def _best_branches(steps: list[DataFrame], ways: DataFrame, branches: int) -> DataFrame:
    """The messages of each tree's best conversations: ``leaf``, ``id``, ``up`` (steps from the leaf) and ``score``."""
    parents = steps[0].select(F.col("up").alias("id")).distinct()
    best = Window.partitionBy("top").orderBy(F.desc("score"), "id")
    leaves = (ways.join(parents, "id", "left_anti").select("id", "top", (F.col("score") / F.col("steps")).alias("score"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches))
    path = materialize(leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"), "score"))
    for step in steps[:-1]:  # the last one leads nowhere, or around in circles
        further = path.join(step.select("id", F.col("up").alias("next"), "steps"), "id")
        path = path.unionByName(materialize(further.select(
            "leaf", F.col("next").alias("id"), (F.col("up") + F.col("steps")).alias("up"), "score")))
    return path


def format_conversations(messages: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """Format the best conversations of each reply tree.

    ``messages`` has ``id``, ``parent`` (null for a first message), ``role``, ``text``
    and ``score``. Returns ``leaf`` (the last message's id), ``score`` (the mean),
    ``text`` and ``segments``: the same text in parts, each with ``trained``, which is
    true for texts of the assistant only. A reply to an unknown message starts a tree.
    A null role or text counts as empty, a null score as 0. Of rows with the same id
    the first by parent, role and text counts; rows without an id, and replies in a
    circle, have no place in a tree and are left out. Other columns are ignored, and
    an empty table gives an empty result.
    """
    row = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score")
    messages = materialize(messages.where("id is not null").groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*"))
    path = _best_branches(*_jumps(messages), branches)

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    start = F.concat(F.lit(START), _replace_all(F.col("role"), _ROLE), F.lit("\n"))
    turn = F.array(segment(start, F.lit(False)), segment(escape(F.col("text")), F.col("role") == TRAINED_ROLE), segment(F.lit(END), F.lit(False)))
    turns = path.join(messages.select("id", turn.alias("turn")), "id")
    whole = turns.groupBy("leaf").agg(
        F.first("score").alias("score"), F.sort_array(F.collect_list(F.struct("up", "turn")), asc=False).alias("turns"))
    return whole.select("leaf", "score", F.flatten("turns.turn").alias("segments")).select(
        "leaf", "score", F.array_join("segments.text", "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """Turns of a formatted conversation, as ``role`` and ``text``, exactly as they were before."""
    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        body = F.substring(x, F.length(role) + 2, F.length(x) - F.length(role) - 1 - len(END))
        return F.struct(_replace_all(role, [(new, old) for old, new in reversed(_ROLE)]).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def trained_texts(segments: Column) -> Column:
    """The texts that a model is trained to write, as they were before formatting."""
    return F.transform(F.filter(segments, lambda x: x["trained"]), lambda x: unescape(x["text"]))
