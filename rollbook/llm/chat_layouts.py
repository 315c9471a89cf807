"""Normalize chat records of mixed layouts to canonical turns, using only column expressions.

A record's *fingerprint* is the hash of its nested field paths, such as ``messages[].role``. It
selects one of the declared layouts, which maps the record's fields to roles and texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.chat_records import JsonRecord, Record, TypedRecord
from rollbook.llm.frames import nest_input_columns, materialize, unnest_input_columns
from rollbook.operators.scaling import numbered

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_TURN_ORDER = ("number", "role", "text")


@dataclass(frozen=True)
class FixedTurn:
    """A fixed-role turn whose text is the given fields, separated by blank lines.

    Nested fields use dot notation. A turn with only optional fields is omitted when they are all
    missing or empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def read(self, record: Record) -> Column:
        """Extract this turn from a record as an array of zero or one turns."""
        fields = (record.text(path) for path in self.required + self.optional)
        text = F.concat_ws("\n\n", *(F.nullif(value, F.lit("")) for value in fields))
        turn = F.struct(F.lit(self.role).alias("role"), text.alias("text"))
        return F.filter(
            F.array(turn), lambda x: (x["text"] != "") | bool(self.required)
        )


@dataclass(frozen=True)
class MessageList:
    """An array of message objects, one per turn. ``aliases`` maps roles to canonical names."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    @property
    def required(self) -> tuple[str, ...]:
        """The paths of the role and text fields."""
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def read(self, record: Record) -> Column:
        """Extract the turns from a record's message array."""
        alias_literals = map(F.lit, chain(*self.aliases.items()))
        aliases = F.create_map(*alias_literals).cast("map<string, string>")

        def to_turn(message: Record) -> Column:
            role = message.text(self.role)
            role = F.coalesce(F.try_element_at(aliases, role), role)
            return F.struct(role.alias("role"), message.text(self.text).alias("text"))

        return record.each(self.path, to_turn)


Layout = Sequence[FixedTurn | MessageList]

_SYSTEM = FixedTurn("system", optional=("system",))

LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, MessageList("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        MessageList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM,
        FixedTurn("user", ("instruction",), ("input",)),
        FixedTurn("assistant", ("output",)),
    ),
    "prompt": (
        _SYSTEM,
        FixedTurn("user", ("prompt",)),
        FixedTurn("assistant", ("completion",)),
    ),
    "question": (
        FixedTurn("user", ("question.text",), ("question.context",)),
        FixedTurn("assistant", ("answer.text",)),
    ),
}


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns`` and ``problem`` columns derived from ``record``.

    A record is a JSON string, or a struct whose null fields count as missing. Paths that no layout
    uses are ignored, so metadata and field order do not matter. If two layouts have the same paths,
    the first takes precedence. Null roles and texts become empty strings.

    A record that cannot be normalized keeps its row, with null layout and turns and an error code
    in ``problem``: "not_an_object" (including null), "unknown_layout", or "too_large" for JSON over
    Spark's 128 MB parsing limit. A struct may hold texts of any length. Duplicate rows are kept.
    Other columns pass through unless an output column overwrites them. Empty input produces empty
    output.
    """
    layout_by_paths = {
        paths: name
        for name in reversed(list(layouts))
        for paths in _enumerate_path_sets(layouts[name])
    }
    known_paths = sorted(set(chain(*layout_by_paths)))
    layout_by_fingerprint = F.create_map(
        *chain(
            *(
                (F.xxhash64(F.lit(list(paths))), F.lit(name))
                for paths, name in layout_by_paths.items()
            )
        )
    )
    data_type = records.schema["record"].dataType
    raw_record = F.col("record")
    if isinstance(data_type, StructType):
        record, parsed = TypedRecord(F.col("parsed"), data_type), raw_record
    else:
        record, parsed = JsonRecord(F.col("parsed")), JsonRecord.parse(raw_record)

    turns = F.lit(None).cast(TURNS_SCHEMA)
    layout = F.col("layout")
    for name, parts in layouts.items():
        layout_turns = F.concat(*(part.read(record) for part in parts))
        turns = F.when(layout == name, layout_turns).otherwise(turns)
    error_code = F.coalesce(
        record.problem(F.col("row.record")), F.lit("unknown_layout")
    )
    classified_df = (
        nest_input_columns(records, parsed=parsed)
        .withColumn("fingerprint", F.xxhash64(record.paths(known_paths)))
        .withColumn("layout", F.try_element_at(layout_by_fingerprint, "fingerprint"))
    )
    output_columns = {
        "fingerprint": F.col("fingerprint"),
        "layout": layout,
        "turns": turns,
    }
    return unnest_input_columns(
        classified_df, output_columns | {"problem": F.when(layout.isNull(), error_code)}
    )


def group_turns_into_parts(
    df: DataFrame, turns_per_part: int = 256, bytes_per_part: int = 16 << 20
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)`` rows.

    A long conversation is split into parts of at most ``turns_per_part`` turns and
    ``bytes_per_part`` bytes, so that no task holds all of it; sort by ``part`` to restore their
    order. An oversized text is never split and gets its own part. Null roles and texts become empty
    strings. Rows with duplicate turn numbers are all kept, ordered by role and text, and null turn
    numbers sort last. Rows with a null id form one conversation. Other columns are ignored. Empty
    input produces empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turns_df = df.select(
        F.struct("conv_id", F.floor(turn_number / turns_per_part).alias("index")).alias(
            "stretch"
        ),
        turn_number.alias("number"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    return (
        _split_oversized_parts(turns_df, turns_per_part, bytes_per_part)
        .groupBy("stretch.conv_id", "stretch.index", "share")
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(
                "turns"
            )
        )
        .select("conv_id", F.struct("index", "share").alias("part"), "turns")
    )


def _split_oversized_parts(
    turns_df: DataFrame, max_turns: int, max_bytes: int
) -> DataFrame:
    """Add ``share``, which splits each ``stretch`` into consecutive chunks within both limits.

    Only long texts, or duplicate or null turn numbers, can make a group oversized, and only those
    groups are sorted. The chunk size assumes every turn is as long as the group's longest.
    """
    n_bytes = F.octet_length("role").cast("long") + F.octet_length("text")
    max_turns_by_bytes = F.floor(F.try_divide(F.lit(max_bytes), F.max(n_bytes)))
    group_stats_df = turns_df.groupBy("stretch").agg(
        ((F.count("*") > max_turns) | (F.sum(n_bytes) > max_bytes)).alias("is_crowded"),
        F.greatest(F.least(max_turns_by_bytes, F.lit(max_turns)), F.lit(1)).alias(
            "per_share"
        ),
    )
    oversized_groups_df = materialize(group_stats_df.where("is_crowded"), "stretches")
    unsplit_df = turns_df.withColumn("share", F.lit(0).cast("long"))
    if oversized_groups_df.isEmpty():
        return unsplit_df
    to_split_df = turns_df.join(oversized_groups_df, "stretch")
    numbered_df = numbered(
        to_split_df, ["stretch"], _TURN_ORDER, max_window_rows=max_turns
    )
    split_df = numbered_df.selectExpr(
        *turns_df.columns, "(position - 1) div per_share AS share"
    )
    return unsplit_df.join(oversized_groups_df, "stretch", "anti").unionByName(split_df)


def _enumerate_path_sets(layout: Layout) -> Iterator[tuple[str, ...]]:
    """Yield every set of field paths that matches a layout, as a sorted tuple."""
    required = {path for part in layout for path in part.required}
    optional = [path for part in layout for path in part.optional]
    for size in range(len(optional) + 1):
        for present in combinations(optional, size):
            yield tuple(sorted(required.union(present)))
