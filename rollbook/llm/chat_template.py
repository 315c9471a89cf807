"""Format turns as training text with a loss mask, and parse it back, using only column expressions.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of these three markers, with any number of backslashes after its ``<``, the marker is
escaped with one more backslash. Escaping is reversible and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import nest_input_columns, unnest_input_columns

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def format_chats(chats_df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Apply the chat template to ``turns``, adding ``formatted`` and ``loss_spans`` columns.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of the text of one
    ``trained_role`` turn. Null roles and texts become empty strings, and an empty text has a
    zero-length span. An empty ``turns`` array produces an empty string, and a null one produces
    nulls. Texts are never truncated. Duplicate rows are kept. Other columns pass through unless an
    output column overwrites them. Empty input produces empty output.
    """

    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(TEXT)).alias("head"),
            escape(turn["text"]).alias("body"),
            (turn["role"] == trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn["is_trained"], F.array_append(acc["spans"], span))
        end = start + length + len(CLOSE)
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("end"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    formatted_turns = F.transform(
        "rendered", lambda turn: F.concat(turn["head"], turn["body"], F.lit(CLOSE))
    )
    return unnest_input_columns(
        nest_input_columns(chats_df, rendered=F.transform("turns", render_turn)),
        {
            "formatted": F.array_join(formatted_turns, ""),
            "loss_spans": F.aggregate("rendered", initial_state, accumulate_spans)[
                "spans"
            ],
        },
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(formatted_turn, TEXT, 1), F.lit(len(OPEN) + 1)
        )
        text = F.substring_index(formatted_turn, TEXT, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    """Escape template markers in ``text``. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), f"<{_MARKER_LOOKAHEAD}", r"<\\"
    )


def unescape(text: Column) -> Column:
    """Unescape template markers; the inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")
