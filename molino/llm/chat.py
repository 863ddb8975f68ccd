"""Chat transcripts of any known layout in one template, with the assistant's words marked for the loss.

A record is JSON of unknown layout.  The hash of its nested field paths is its
fingerprint, which selects a mapping from the layout to turns of role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
TURNS = "array<struct<role:string,text:string>>"


def _messages(field: str, role: str, text: str) -> str:
    turn = _turn(f"variant_get(m, '$.{role}', 'string')", f"variant_get(m, '$.{text}', 'string')")
    return f"transform(variant_get(record, '$.{field}', 'array<variant>'), m -> {turn})"


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', coalesce({role}, ''), 'text', coalesce({text}, ''))"


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


#: Field paths of each known layout, and the SQL expression that turns a record into turns.
LAYOUTS = {
    "messages,messages[].content,messages[].role": _messages("messages", "role", "content"),
    "conversations,conversations[].from,conversations[].value": _messages("conversations", "from", "value"),
    "completion,prompt": f"array({_turn("'user'", _field('prompt'))}, {_turn("'assistant'", _field('completion'))})",
    "instruction,output": f"array({_turn("'user'", _field('instruction'))}, {_turn("'assistant'", _field('output'))})",
    "chosen,history,history[].content,history[].role": (
        f"concat({_messages('history', 'role', 'content')}, array({_turn("'assistant'", _field('chosen'))}))"
    ),
}


#: Objects and lists that are no list of objects; three levels of them are looked through.
_INNER = r": (OBJECT|ARRAY)<(?!OBJECT<)[^<>]*>"


def fingerprint(record: Column) -> Column:
    """Hash of the sorted nested field paths of a variant that any layout uses, whatever its values and their types."""
    used = F.array(*[F.lit(path) for path in sorted({path for paths in LAYOUTS for path in paths.split(",")})])
    return F.xxhash64(F.array_join(F.array_intersect(field_paths(record), used), ","))


def field_paths(record: Column) -> Column:
    """The sorted field paths of a variant: its fields, and those of objects in lists, marked by ``[]``."""
    schema = F.schema_of_variant(record)
    for _ in range(3):
        schema = F.regexp_replace(schema, _INNER, ": $1")
    nested = F.regexp_extract_all(schema, F.lit(r"([^\s<>:,]+): ARRAY<OBJECT<([^<>]*)>>"), F.lit(0))
    flat = F.regexp_replace(schema, r"ARRAY<OBJECT<[^<>]*>>", "ARRAY")
    names = F.regexp_extract_all(flat, F.lit(r"([^\s<>:,]+): "), F.lit(1))
    below = F.flatten(
        F.transform(
            nested,
            lambda n: F.transform(
                F.regexp_extract_all(F.regexp_replace(n, r"^[^:]+: ", ""), F.lit(r"([^\s<>:,]+): "), F.lit(1)),
                lambda f: F.concat(F.regexp_extract(n, r"^[^:]+", 0), F.lit("[]."), f),
            ),
        )
    )
    return F.array_sort(F.concat(names, below))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id``, ``turns``, ``status`` from ``conv_id`` and ``record``, a JSON text of any layout in ``LAYOUTS``.

    Missing or null roles and texts count as empty, and fields that no layout
    uses are ignored.  ``status`` is ``ok``, or else turns are null:
    ``unreadable`` for a record that is null, no JSON or over Spark's limit of
    128 MiB, ``unknown layout`` for others.
    """
    parsed = records.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.try_parse_json(F.col("record").cast("string")).alias("record"))
    parsed = parsed.withColumn("layout", fingerprint(F.col("record")))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), F.expr(mapping)).otherwise(turns)
    status = F.when(F.col("record").isNull(), "unreadable").when(F.col("turns").isNull(), "unknown layout").otherwise("ok")
    return parsed.select("conv_id", "record", turns.alias("turns")).select("conv_id", "turns", status.alias("status"))


def escaped(text: Column) -> Column:
    """The text with backslashes doubled and one put into each ``<|``, so that it holds no control string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``pieces`` from canonical turns.

    The ``text`` of all pieces in order is the formatted conversation, see
    ``whole_text``; ``in_loss`` marks the pieces that assistants say.  A
    conversation without turns has no pieces.  The time for a conversation
    grows in proportion to its length.
    """
    piece = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    of_turn = lambda turn: F.array(
        piece(F.concat(F.lit(BEGIN), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
        piece(escaped(turn["text"]), turn["role"] == ASSISTANT),
        piece(F.lit(END + "\n"), F.lit(False)),
    )
    turns = F.coalesce("turns", F.array().cast(TURNS))
    return conversations.select("conv_id", F.flatten(F.transform(turns, of_turn)).alias("pieces"))


def whole_text(pieces: Column) -> Column:
    """The text that ``pieces`` make up."""
    return F.array_join(pieces["text"], "")


def read_back(texts: DataFrame) -> DataFrame:
    """``conv_id``, ``turns``, ``loss_text``, ``formatted_chars`` from the output of ``formatted``."""
    loss = unescaped(whole_text(F.filter("pieces", lambda p: p["in_loss"])))
    texts = texts.select("conv_id", whole_text(F.col("pieces")).alias("formatted"), loss.alias("loss_text"))
    written_turns = F.filter(F.split("formatted", F.lit(r"\Q" + END + "\n" + r"\E")), lambda t: t != "")
    turn = lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$", 1)).alias("role"),
        unescaped(F.regexp_extract(t, r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$", 2)).alias("text"),
    )
    return texts.select("conv_id", F.transform(written_turns, turn).alias("turns"), "loss_text", F.length("formatted").alias("formatted_chars"))
