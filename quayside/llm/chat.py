"""Format chat records of different layouts for training.

A record's layout is recognised by its fingerprint, a hash of its nested field
paths.  The fingerprint selects one of the declared mappings, which turns the
record into a list of turns (role, text).  The chat template marks turns with
control strings; the same strings inside a text are escaped, so formatted
records can be read back without loss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_TYPE = "array<struct<role string, text string>>"
START, END = "<|im_start|>", "<|im_end|>"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Nested field paths of a type, such as ``messages[].role``, sorted."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, StructType):
        dot = f"{prefix}." if prefix else ""
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, dot + f.name))
    return [prefix]


def fingerprint(paths: Column) -> Column:
    """Hash of a sorted array of field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def _turns(*pairs: tuple[str, Column]) -> Column:
    """Fixed roles with their texts; a turn whose field is null is left out."""
    every = F.array(*[F.struct(F.lit(role).alias("role"), text.cast("string").alias("text"))
                      for role, text in pairs])
    return F.filter(every, lambda t: t["text"].isNotNull())


def _listed(messages: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(messages, lambda m: F.struct(
        m[role].cast("string").alias("role"), m[text].cast("string").alias("text")))


#: Field paths of each known layout, and the turns its fields hold.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("messages[].content", "messages[].role"): _listed("messages", "role", "content"),
    ("turns[].role", "turns[].text"): _listed("turns", "role", "text"),
    ("conversations[].from", "conversations[].value"): _listed("conversations", "from", "value"),
    ("prompt", "response"): lambda: _turns(
        ("user", F.col("prompt")), ("assistant", F.col("response"))),
    ("completion", "prompt"): lambda: _turns(
        ("user", F.col("prompt")), ("assistant", F.col("completion"))),
    ("instruction", "output"): lambda: _turns(
        ("user", F.col("instruction")), ("assistant", F.col("output"))),
    ("input", "instruction", "output"): lambda: _turns(
        ("system", F.col("instruction")), ("user", F.col("input")),
        ("assistant", F.col("output"))),
}
#: Fields that tell layouts apart; a record may have others besides.
TELLING = {path for paths in LAYOUTS for path in paths}
#: Other names of the three usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``id_column`` and ``turns`` of records that may follow different layouts.

    The top-level fields besides ``id_column`` may be the union of several
    layouts: a record's own layout is that of its fields that are not null.  Fields that
    no layout names, such as a source or a date, make no difference.
    Null texts count as empty within a list of messages.  A record of an unknown
    layout gets null ``turns``, so none is lost unseen.
    """
    fields = [f for f in records.schema.fields if f.name != id_column]
    present = F.array_sort(F.flatten(F.array(F.array().cast("array<string>"), *[
        F.when(F.col(f.name).isNotNull(),
               F.array(*[F.lit(p) for p in field_paths(f.dataType, f.name) if p in TELLING])
               .cast("array<string>"))
        .otherwise(F.array().cast("array<string>")) for f in fields])))
    names = {f.name for f in fields}
    known = {paths: mapping for paths, mapping in LAYOUTS.items()
             if {p.split("[")[0] for p in paths} <= names}
    turns = F.lit(None).cast(TURN_TYPE)
    for paths, mapping in known.items():
        mark = fingerprint(F.array(*[F.lit(p) for p in sorted(paths)]))
        turns = F.when(F.col("_layout") == mark, mapping().cast(TURN_TYPE)).otherwise(turns)
    named = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return (records.withColumn("_layout", fingerprint(present))
            .select(id_column, turns.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(
                F.coalesce(named[t["role"]], t["role"], F.lit("")).alias("role"),
                F.coalesce(t["text"], F.lit("")).alias("text")))))


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line: its own line feeds become ``<|n|>``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def format_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_spans``.

    ``formatted`` holds every turn in order between its marks.  ``loss_spans``
    lists where the texts of the assistant stand in it (start from 0, length, in
    characters): a model learns from these only.  A chat without turns is empty; one of
    an unknown layout, whose ``turns`` are null, has a null text.
    """
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _role(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learnt")))
    ends = len(END) + 1
    spans = F.aggregate(
        "_marked",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>")
                 .alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"]) + ends).alias("at"),
            F.when(t["learnt"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(t["head"])).alias("start"),
                F.length(t["body"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return (chats.withColumn("_marked", F.coalesce(marked, F.array().cast(
                "array<struct<head string, body string, learnt boolean>>")))
            .withColumn("formatted", F.when(F.col("turns").isNotNull(), F.array_join(
                F.transform("_marked", lambda t: F.concat(
                    t["head"], t["body"], F.lit(f"{END}\n"))), "")))
            .withColumn("loss_spans", spans).drop("_marked"))


def read_chats(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1),
                           F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows (conv_id, turn, role, text).

    Turns stand in order; rows of the same turn follow by role and text, and
    repeated rows stay.  A null text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_rows")).select(
        "conv_id", F.transform("_rows", lambda t: F.struct(
            t["role"].alias("role"), t["text"].alias("content"))).alias("messages"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format records and describe them as read back from the formatted text."""
    chats = format_chats(canonical_turns(records))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("_turns", read_chats(F.col("formatted")))
            .withColumn("_learnt", learnt_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("_learnt").cast("long").alias("loss_chars"),
                    F.sha2("_learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
