"""Conversations from many layouts as training text with marked turns.

Chat data comes as prompts with completions, as instructions with inputs and
outputs, or as lists of messages, under various field names. The fields that a
record fills are hashed to a fingerprint, which selects the layout that says
where its turns are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Fields:
    """One turn in one or more fields of a record, such as an instruction and
    its input. Any of them may be missing if ``optional``."""

    role: str
    names: tuple[str, ...]
    optional: tuple[str, ...] = ()


@dataclass(frozen=True)
class Messages:
    """A list with a turn in every element."""

    name: str
    role: str
    text: str


@dataclass(frozen=True)
class Layout:
    name: str
    turns: tuple[Fields | Messages, ...]

    def paths(self) -> list[str]:
        """The paths of all fields that the layout reads."""
        found = []
        for x in self.turns:
            found += ([x.name, f"{x.name}[].{x.role}", f"{x.name}[].{x.text}"]
                      if isinstance(x, Messages) else x.names)
        return found

    def shapes(self) -> list[list[str]]:
        """The paths that a record of this layout may fill, in every combination."""
        free = []
        for x in self.turns:
            free += ([f"{x.name}[].{x.role}", f"{x.name}[].{x.text}"]
                     if isinstance(x, Messages) else x.optional)
        return [sorted(set(self.paths()) - set(left)) for n in range(len(free) + 1)
                for left in combinations(free, n)]


SYSTEM = Fields("system", ("system",), ("system",))
LAYOUTS = (
    Layout("messages", (Messages("messages", "role", "content"),)),
    Layout("messages with text", (Messages("messages", "role", "text"),)),
    Layout("conversations", (SYSTEM, Messages("conversations", "from", "value"))),
    Layout("prompt", (SYSTEM, Fields("user", ("prompt",)), Fields("assistant", ("completion",)))),
    Layout("prompt and response", (SYSTEM, Fields("user", ("prompt",)),
                                   Fields("assistant", ("response",)))),
    Layout("question", (SYSTEM, Fields("user", ("question",)), Fields("assistant", ("answer",)))),
    Layout("instruction", (SYSTEM, Fields("user", ("instruction", "input"), ("input",)),
                           Fields("assistant", ("output",)))),
    Layout("instruction with context", (SYSTEM, Fields("user", ("instruction", "context"), ("context",)),
                                        Fields("assistant", ("response",)))),
)
#: Other names of roles in lists of messages.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


# Strings that other chat formats and tokenizers take for marks.
RESERVED = ("<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class Template:
    """How turns are marked in the training text: ``start``, the role,
    ``middle``, the text, ``end``.

    In roles and texts, every mark or ``reserved`` string gets a backslash after
    its first character, on top of those that it has there already. So no
    text can open or close a turn, and each can be read back as it was."""

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = RESERVED

    def __post_init__(self) -> None:
        marks = self.marks()
        if any(a[i:].startswith(b) or b.startswith(a[i:])
               for a in marks for b in marks for i in range(1, len(a))):
            raise ValueError("A mark may not begin inside another.")

    def marks(self) -> tuple[str, ...]:
        return self.start, self.middle, self.end, *self.reserved

    def _pattern(self, first: str, backslash: str = "") -> str:
        """Where a mark begins, whatever backslashes follow its first character."""
        rests: dict[str, list[str]] = {}
        for x in self.marks():
            rests.setdefault(re.escape(x[0]), []).append(re.escape(x[1:]))
        return "|".join(first.format(c) + backslash + rf"(?=\\*(?:{'|'.join(rest)}))"
                        for c, rest in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern("{}"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        # Only one of the groups takes part in a match; the others are empty.
        groups = "".join(f"${i + 1}" for i in range(len({x[0] for x in self.marks()})))
        return F.regexp_replace(text, self._pattern("({})", r"\\"), groups)


def record_schema(layouts: Sequence[Layout] = LAYOUTS) -> str:
    """The type of a record that holds all fields of the layouts."""
    lists: dict[str, set[str]] = {}
    plain: set[str] = set()
    for x in (x for layout in layouts for x in layout.turns):
        if isinstance(x, Messages):
            lists.setdefault(x.name, set()).update((x.role, x.text))
        else:
            plain.update(x.names)
    fields = [f"`{x}` string" for x in sorted(plain)]
    fields += [f"`{name}` array<struct<{', '.join(f'`{x}`: string' for x in sorted(inner))}>>"
               for name, inner in sorted(lists.items())]
    return ", ".join(fields)


def read_records(docs: DataFrame, record_col: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Put the fields of JSON records into columns, in place of ``record_col``.
    Texts may be of any length. What is no JSON object has no fields."""
    longest = {"maxStringLen": str(2**31 - 1)}
    parsed = docs.withColumn("_record", F.from_json(record_col, record_schema(layouts), longest))
    names = parsed.schema["_record"].dataType.names
    kept = [c for c in docs.columns if c != record_col and c not in names]
    return parsed.select(*kept, "_record.*")


def gather_messages(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One record with a list of messages from rows that hold one turn each.

    Rows of the same place follow their role and text; those without a place come
    last. A null role or text is empty. Rows with a null id are one conversation.
    A conversation is one training text, so it must fit in a task."""
    turn = F.struct(F.col(order_col).isNull().alias("last"), F.col(order_col).alias("place"),
                    F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("messages")).select(
        id_col, F.transform("messages", lambda x: F.struct(x["role"], x["text"])).alias("messages"))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _filled_paths(records: DataFrame, layouts: Sequence[Layout]) -> Column:
    """Sorted paths of the layouts' fields that a record fills. Columns of other
    types than the layouts read count as missing."""
    found = {}
    for f in records.schema:
        kind = f.dataType.simpleString()
        if kind == "string":
            found[f.name] = F.col(f"`{f.name}`").isNotNull()
        elif kind.startswith("array<struct<"):
            found[f.name] = F.col(f"`{f.name}`").isNotNull()
            for inner in f.dataType.elementType:
                if inner.dataType.simpleString() == "string":
                    found[f"{f.name}[].{inner.name}"] = F.exists(
                        F.col(f"`{f.name}`.`{inner.name}`"), lambda x: x.isNotNull())
    known = sorted({path for layout in layouts for path in layout.paths()} & set(found))
    return F.array_compact(F.array(*[F.when(found[path], F.lit(path)) for path in known],
                                   F.lit(None).cast("string")))


def _turns(records: DataFrame, layout: Layout) -> Column | None:
    """A record's turns by the layout; None if the table lacks its lists."""
    def text_of(x: Fields) -> Column:
        names = [F.col(f"`{c}`") for c in x.names if c in records.columns]
        turn = F.struct(F.lit(x.role).alias("role"), F.concat_ws("\n\n", *names).alias("text"))
        filled = F.coalesce(*names, F.lit(None).cast("string")).isNotNull()
        return F.when(filled, F.array(turn)).otherwise(F.array().cast(TURNS))

    def listed(x: Messages) -> Column:
        present = {f.name for f in records.schema[x.name].dataType.elementType}

        def part(message: Column, name: str) -> Column:
            return F.coalesce(message[name], F.lit("")) if name in present else F.lit("")

        def turn(message: Column) -> Column:
            role = part(message, x.role)
            for other, name in ROLE_NAMES.items():
                role = F.when(role == other, name).otherwise(role)
            return F.struct(role.alias("role"), part(message, x.text).alias("text"))

        return F.transform(f"`{x.name}`", turn)

    if any(x.name not in records.columns for x in layout.turns if isinstance(x, Messages)):
        return None
    parts = [listed(x) if isinstance(x, Messages) else text_of(x) for x in layout.turns]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (roles and texts) to records.

    A record may fill any of the fields that the layouts name; their paths'
    fingerprint selects the layout. Other columns have no say. An empty text
    counts as filled, a null one as missing. Where no layout has just these
    fields, as in a record with both a prompt and messages, ``layout`` and
    ``turns`` are null. Columns of these two names are replaced."""
    records = records.drop("layout", "turns")
    name, turns, seen = F.lit(None).cast("string"), F.lit(None).cast(TURNS), set()
    own = F.col("_fingerprint")
    for layout in layouts:
        # Of two layouts with the same fields, the first counts.
        shapes = [x for x in layout.shapes() if tuple(x) not in seen]
        seen.update(map(tuple, shapes))
        found = _turns(records, layout)
        if found is not None and shapes:
            fits = _any_of(own, shapes)
            name = F.when(fits, layout.name).otherwise(name)
            turns = F.when(fits, found).otherwise(turns)
    marked = records.withColumn("_fingerprint", fingerprint(_filled_paths(records, layouts)))
    return marked.withColumns({"layout": name, "turns": turns}).drop("_fingerprint")


def _any_of(own: Column, shapes: Sequence[Sequence[str]]) -> Column:
    prints = [fingerprint(F.array(*map(F.lit, shape))) for shape in shapes]
    return F.array_contains(F.array(*prints), own)


def format_turns(turns: Column, template: Template = Template()) -> Column:
    """The training text in parts, each with ``trained``: whether a model learns
    to write it. Joined, the parts are the text."""
    def part(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def parts(x: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escape(x["role"]), F.lit(template.middle))
        return F.array(part(head, F.lit(False)),
                       part(template.escape(x["text"]), x["role"].isin(*template.trained)),
                       part(F.lit(template.end), F.lit(False)))

    return F.flatten(F.transform(turns, parts))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The roles and texts that a training text was made of."""
    def quoted(mark: str) -> Column:
        return F.lit(re.escape(mark))

    def turn(x: Column) -> Column:
        halves = F.split(x, quoted(template.middle), -1)
        role = F.substring(halves[0], len(template.start) + 1, 2**31 - 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(halves[1]).alias("text"))

    # Nothing follows the last end mark.
    return F.transform(F.filter(F.split(text, quoted(template.end), -1), lambda x: x != ""), turn)


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS,
                 template: Template = Template()) -> DataFrame:
    """Records of any known layout as training text with a loss mask.

    Returns all other columns, ``layout`` and ``parts``: see
    :func:`canonical_turns` and :func:`format_turns`. Repeated records and ids
    are kept. A record without turns has no parts, one of an unknown layout null.
    An empty table gives no rows."""
    found = canonical_turns(records, layouts)
    fields = {path for layout in layouts for path in layout.paths()}
    kept = [c for c in found.columns if c not in fields and c not in ("turns", "parts")]
    return found.select(*kept, format_turns(F.col("turns"), template).alias("parts"))
