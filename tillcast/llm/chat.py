"""Chat formatting: records of different layouts become conversations in one template.

Each record (a variant) gets a fingerprint, the hash of all its nested field paths.  The fingerprint selects
a declared layout, which says where the turns, their roles and their texts are.  The turns of a conversation
are written one after another:

    <turn user>
    text
    </turn>

Roles are URL-encoded in the mark.  A text that itself holds `<turn` or `</turn` gets a backslash before
it (one more if it already has some), so texts can be read back unchanged.  Assistant texts are under the
loss mask, given as spans of the formatted conversation.

Null texts and roles count as empty; a null system text is no turn.  Turns are ordered by turn number (null
first), then role and text; repeated rows stay.  A record that fits no layout stays as a conversation without
turns, and `rejected` lists it with its content.  Fields without text (numbers, booleans, nulls) that no layout
names are left out of the fingerprint; a further field with text makes another layout, so no text is lost
unnoticed.  All of it is DataFrame functions.  A conversation is one output value, so its turns must fit one row.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(?<!\\)\\*+</?turn"
TURN = r"(?s)<turn ([^>]*)>\n(.*?)\n</turn>\n"
TURN_TYPE = "array<struct<turn bigint, role string, text string>>"
TEXTLESS = r"(?:VOID|BOOLEAN|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"
UNREAD = ("id",)  # fields whose text is no part of a conversation


@dataclass(frozen=True)
class Layout:
    """Shapes of the records that hold their turns alike, and an SQL expression over the variant `record` for the turns."""

    shapes: tuple[str, ...]
    turns: str

    @property
    def fingerprints(self) -> list[str]:
        return [hashlib.sha256(s.encode()).hexdigest() for s in self.shapes]


def _field(path: str, of: str = "record", kind: str = "string") -> str:
    return f"try_variant_get({of}, '{path}', '{kind}')"


def _turn(turn: str, role: str, text: str) -> str:
    return f"named_struct('turn', cast({turn} as bigint), 'role', {role}, 'text', {text})"


def _with_system(turns: str) -> str:
    """The turns behind the record's system text, if it has one."""
    system = _turn("-1", "'system'", f"coalesce({_field('$.system')}, {_field('$.system_prompt')})")
    return f"concat(filter(array({system}), t -> t.text is not null), {turns})"


def _shapes(fields: list[str], *optional: str) -> tuple[str, ...]:
    """Shapes of records with these fields, with and without each optional one, and with or without a system text."""
    sets = [fields]
    for name in optional:
        sets += [[*s, name] for s in sets]
    return tuple(f"OBJECT<{', '.join(sorted([*s, *system]))}>" for s in sets for system in ([], ["system"], ["system_prompt"]))


def _messages(items: str, role: str, text: str) -> Layout:
    role_name = f"lower({_field(f'$.{role}', 'item')})"
    named = f"case {role_name} when 'human' then 'user' when 'gpt' then 'assistant' else {_field(f'$.{role}', 'item')} end"
    turns = f"transform({_field(f'$.{items}', kind='array<variant>')}, (item, i) -> {_turn('i', named, _field(f'$.{text}', 'item'))})"
    return Layout(_shapes([f"{items}: ARRAY<OBJECT<{', '.join(sorted([role, text]))}>>"]), _with_system(turns))


def _exchange(asked: str, answered: str) -> Layout:
    question = f"concat_ws('\\n\\n', {_field(f'$.{asked}')}, nullif({_field('$.input')}, ''))"
    turns = f"array({_turn('0', repr('user'), question)}, {_turn('1', repr('assistant'), _field(f'$.{answered}'))})"
    return Layout(_shapes([asked, answered], "input"), _with_system(turns))


LAYOUTS = (
    Layout(("OBJECT<role, text, turn>",), f"array({_turn(_field('$.turn', kind='bigint'), _field('$.role'), _field('$.text'))})"),
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    _exchange("instruction", "output"),
    _exchange("instruction", "response"),
    _exchange("prompt", "response"),
    _exchange("prompt", "completion"),
    _exchange("question", "answer"),
    _exchange("question", "response"),
)


def shape(layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """All nested field paths of the variant `record`, such as `OBJECT<messages: ARRAY<OBJECT<content, role>>>`."""
    named = "|".join(sorted({name for layout in layouts for s in layout.shapes for name in re.findall(r"\w+", s)}))
    name = r"(?:`(?:[^`]|``)*`|\w+)"
    dropped = rf"(?<=[< ])(?:(?!(?:{named}): ){name}: {TEXTLESS}|(?:{'|'.join(UNREAD)}): (?:STRING|{TEXTLESS}))(?:, |(?=>))"
    kept = F.regexp_replace(F.regexp_replace(F.schema_of_variant("record"), dropped, ""), ", >", ">")
    return F.regexp_replace(kept, rf": (?:STRING|{TEXTLESS})(?=[,>])", "")


def turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Canonical turns (conv_id, turn, role, text) of (conv_id, record) rows."""
    chosen = F.lit(None).cast(TURN_TYPE)
    for layout in reversed(layouts):
        chosen = F.when(F.col("layout").isin(layout.fingerprints), F.expr(layout.turns).cast(TURN_TYPE)).otherwise(chosen)
    marked = records.select("conv_id", "record", F.sha2(shape(layouts), 256).alias("layout"))
    return marked.select("conv_id", F.explode_outer(chosen).alias("t")).select("conv_id", F.col("t").isNotNull().alias("found"), "t.*")


def rejected(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The (conv_id, record) rows that fit no layout: conv_id, shape and the record as JSON text."""
    known = [f for layout in layouts for f in layout.fingerprints]
    shaped = records.select("conv_id", shape(layouts).alias("shape"), F.to_json("record").alias("record"))
    return shaped.where(F.col("shape").isNull() | ~F.sha2("shape", 256).isin(known))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn)", "$1")


def formatted(canonical: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text, and the spans (from 0) of the texts under the loss mask."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    parts = canonical.select("conv_id", "turn", "role", "text", "found", head.alias("head"), escape(text).alias("body"))
    piece = F.when(F.col("found"), F.concat("head", "body", F.lit("\n</turn>\n"))).otherwise("")
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("piece", piece).withColumn("end", F.sum(F.length("piece")).over(so_far)).withColumn("n", F.count("*").over(so_far))
    start = F.col("end") - F.length("piece") + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.length("body").alias("length")))
    listed = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "piece", span.alias("span")))).alias("all"))
    return listed.select("conv_id", F.array_join("all.piece", "").alias("formatted"), F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations: their turns (role, text) in order and all text under the loss mask."""
    roles = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(2))
    both = F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"])))
    return conversations.select("conv_id", "formatted", both.alias("turns"), F.array_join(masked, "").alias("loss_text"))


def digests(rows: DataFrame) -> DataFrame:
    """Format turn rows (conv_id, turn, role, text) and describe what is read back from the output."""
    records = rows.select("conv_id", F.to_variant_object(F.struct("turn", "role", "text")).alias("record"))
    back = read_back(formatted(turns(records)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
