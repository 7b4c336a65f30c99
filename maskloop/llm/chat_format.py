"""Chat transcripts as training text, with DataFrame functions only.

A template declares how a turn is written and which roles are learnt from; a finite-state machine
over the roles says whether the turns follow each other as they should.  Control strings inside
messages are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _literal(text: str) -> str:
    """``text`` as a regular expression that matches just it."""
    return r"\Q" + text + r"\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, the role's title, ``titled``, the message and ``end``.

    Control strings are ``start`` and ``end`` without its line breaks; where a
    message contains one, a backslash is put before it.  ``follows`` maps a state (the last role,
    or ``start``) to the roles that may come next; a transcript may end after a role of ``last``.
    """

    start: str = "### "
    titled: str = ":\n"
    end: str = "\n</turn>\n"
    titles: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant"})
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def control(self) -> str:
        """Regular expression of the control strings."""
        return f"({_literal(self.end.strip())}|{_literal(self.start)})"

    def escape(self, message: Column) -> Column:
        return F.regexp_replace(message, self.control(), r"\\$1")

    def unescape(self, message: Column) -> Column:
        return F.regexp_replace(message, r"\\" + self.control(), "$1")

    def title(self, role: Column) -> Column:
        """The declared title; another role is written as it is, in quotes, line breaks escaped."""
        other = F.concat(F.lit('"'), F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit('"'))
        known = F.lit(None).cast("string")
        for name, title in self.titles.items():
            known = F.when(role == name, title).otherwise(known)
        return F.coalesce(known, other)

    def role(self, title: Column) -> Column:
        """The role that :meth:`title` has written."""
        inner = F.substring(title, F.lit(2), F.length(title) - 2)
        inner = F.array_join(F.transform(F.split(inner, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")
        known = F.lit(None).cast("string")
        for name, shown in self.titles.items():
            known = F.when(title == shown, name).otherwise(known)
        return F.coalesce(known, inner)


def turns_in_order(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per transcript with its ``turns`` (``role``, ``text``), ordered by turn, then role
    and text.  A null role or text counts as empty; transcripts with a null id are one."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"]))
    return rows.groupBy(F.col(id).alias("conv_id")).agg(turns.alias("turns"))


def formatted_chats(transcripts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``transcripts`` (with ``turns``) with ``well_ordered`` (what the state machine says) and
    ``segments``: pieces of text with ``learnt``, true for the messages to learn from."""
    allowed = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.when(
        F.concat(state, F.lit(">"), turn["role"]).isin(allowed), turn["role"]).otherwise("refused"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        F.struct(F.concat(F.lit(template.start), template.title(turn["role"]), F.lit(template.titled)).alias("text"),
                 F.lit(False).alias("learnt")),
        F.struct(template.escape(turn["text"]).alias("text"), turn["role"].isin(list(template.learnt)).alias("learnt")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("learnt")))))
    return transcripts.withColumn("well_ordered", state.isin(list(template.last))).withColumn("segments", segments)


def parsed_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """``role`` and ``text`` of every turn, read from a formatted transcript."""
    pieces = F.filter(F.split(formatted, _literal(template.end)), lambda piece: piece != "")
    titled = _literal(template.titled)

    def read(piece: Column) -> Column:
        title = F.regexp_extract(piece, f"^{_literal(template.start)}(.*?){titled}", 1)
        begin = F.length(title) + len(template.start) + len(template.titled) + 1
        return F.struct(template.role(title).alias("role"),
                        template.unescape(F.substring(piece, begin, F.length(piece))).alias("text"))

    return F.transform(pieces, read)


def chat_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Proof that nothing is lost or masked wrongly, read back from the formatted transcripts.

    ``n_turns`` and ``turns_sha256`` cover all roles and texts, ``loss_chars`` and ``loss_sha256``
    the text to learn from, ``formatted_chars`` the whole output.
    """
    chats = formatted_chats(turns_in_order(rows), template)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learnt = F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: template.unescape(s["text"]))
    chats = chats.select("conv_id", "well_ordered", whole.alias("formatted"), F.array_join(learnt, "").alias("loss"))
    chats = chats.select("*", parsed_turns(F.col("formatted"), template).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "well_ordered")
