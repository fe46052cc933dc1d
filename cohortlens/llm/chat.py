"""Turn chat records of different layouts into one training format.

Records arrive as JSON in whatever layout their source uses. The paths of a record's nested
fields are hashed to a fingerprint for each known layout, over the paths that the layout
needs; further fields, such as an id or a sender's name, make no difference. The fingerprint
selects a declarative mapping that says where the turns, roles and texts lie. The canonical
turns are then written as one text per record, with the spans of the assistant's words, which
are the ones a model should learn from.

Control strings inside roles and texts are escaped, so that no text can open or close a
turn, and ``read_turns`` gets every role and text back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import packed, running_totals, unpacked

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNT_ROLE = "assistant"

# What could pass for a control string of this or another common template: its first
# character, escape marks, and the rest. Escaping adds one mark, reading removes one.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
_TURN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n"
_TURNS = "array<struct<role:string,text:string>>"
# The fields of a JSON object; nested ones stay JSON.
_FIELDS = "map<string,string>"
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class MessageList:
    """Turns listed under ``path``, each with a role and a text field."""

    path: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{name}" for name in (self.role, self.text))

    def messages(self, record: Column) -> Column:
        *outer, last = self.path.split(".")
        for name in outer:
            record = F.from_json(record[name], _FIELDS, _ANY_LENGTH)
        return F.from_json(record[last], f"array<{_FIELDS}>", _ANY_LENGTH)

    def field_paths(self, record: Column) -> Column:
        names = F.array_distinct(F.flatten(F.transform(self.messages(record), lambda m: F.map_keys(m))))
        return F.transform(names, lambda name: F.concat(F.lit(f"{self.path}[]."), name))

    def turns(self, record: Column) -> Column:
        names = F.create_map(*[F.lit(x) for pair in self.roles.items() for x in pair]) \
            if self.roles else None

        def turn(message: Column) -> Column:
            role = message[self.role]
            if names is not None:
                role = F.coalesce(F.element_at(names, role), role)
            return F.struct(role.alias("role"), message[self.text].alias("text"))

        return F.transform(self.messages(record), turn)


@dataclass(frozen=True)
class NamedTexts:
    """One field for each turn; the texts of fields with one role in a row are joined."""

    fields: tuple[str, ...]
    turn_fields: tuple[tuple[str, tuple[str, ...]], ...]

    def turns(self, record: Column) -> Column:
        def text(names: tuple[str, ...]) -> Column:
            parts = F.array(*[record[name] for name in names])
            return F.array_join(F.filter(parts, lambda p: p != ""), "\n\n")

        return F.array(*[F.struct(F.lit(role).alias("role"), text(names).alias("text"))
                         for role, names in self.turn_fields])


# A record that fits several layouts takes the first.
LAYOUTS = {
    "messages": MessageList("messages", "role", "content"),
    "conversations": MessageList("conversations", "from", "value",
                                 {"human": "user", "gpt": "assistant"}),
    "dialogue": MessageList("dialogue.turns", "speaker", "text"),
    "completion": NamedTexts(("prompt", "completion"),
                             (("user", ("prompt",)), ("assistant", ("completion",)))),
    "instruction": NamedTexts(("instruction", "output"),
                              (("user", ("instruction", "input")), ("assistant", ("output",)))),
}


def field_paths(record: Column) -> Column:
    """The paths of a record's own fields and of those in its lists of messages."""
    found = [F.map_keys(record)] + [layout.field_paths(record) for layout in LAYOUTS.values()
                                    if isinstance(layout, MessageList)]
    return F.concat(*[F.coalesce(paths, F.array().cast("array<string>")) for paths in found])


def _fingerprint(paths: Column, fields: tuple[str, ...]) -> Column:
    """The hash of those paths that are among ``fields``, whatever else a record holds."""
    return F.xxhash64(F.array_sort(F.array_intersect(paths, F.array(*[F.lit(f) for f in fields]))))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``learnt`` to every row of JSON records.

    ``learnt`` lists the start and end (exclusive, in code points) of each assistant text
    in ``formatted``. Missing roles and texts count as empty. A record that is null, is not
    JSON or has an unknown layout keeps its row, with null in all three columns. Repeated
    rows give equal results and existing columns of these names are replaced.
    """
    rows = packed(records, record=F.from_json(F.col(record_column), _FIELDS, _ANY_LENGTH))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for name, mapping in reversed(LAYOUTS.items()):
        needed = F.array(*[F.lit(f) for f in sorted(mapping.fields)])
        chosen = _fingerprint(F.col("paths"), mapping.fields) == F.xxhash64(needed)
        layout = F.when(chosen, F.lit(name)).otherwise(layout)
        turns = F.when(chosen, mapping.turns(F.col("record")).cast(_TURNS)).otherwise(turns)
    written = F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"] == LEARNT_ROLE, F.lit(False)).alias("learnt"),
        F.concat(F.lit(OPEN), escaped(F.coalesce(t["role"], F.lit(""))), F.lit(MIDDLE))
        .alias("head"), escaped(F.coalesce(t["text"], F.lit(""))).alias("text")))
    ends = running_totals(F.transform("written", lambda t: (
        F.char_length(t["head"]) + F.char_length(t["text"]) + len(CLOSE)).cast("long")))
    placed = F.filter(F.arrays_zip("written", ends.alias("end")), lambda t: t["written"]["learnt"])
    rows = (rows.withColumn("paths", field_paths(F.col("record")))
            .select("*", layout.alias("layout"), turns.alias("turns"))
            .withColumn("written", written)
            .withColumn("formatted", F.array_join(F.transform("written", lambda t: F.concat(
                t["head"], t["text"], F.lit(CLOSE))), ""))
            .withColumn("learnt", F.transform(placed, lambda t: F.struct(
                (t["end"] - len(CLOSE) - F.char_length(t["written"]["text"])).alias("start"),
                (t["end"] - len(CLOSE)).alias("end")))))
    return unpacked(rows, "layout", "formatted", "learnt")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), as they were given."""
    parts = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)).alias("role"),
                         F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2)).alias("text"))
    return F.transform(parts, lambda t: F.struct(unescaped(t["role"]).alias("role"),
                                                 unescaped(t["text"]).alias("text")))


def read_learnt(formatted: Column, learnt: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(learnt, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
