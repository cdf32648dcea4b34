"""Chats as training texts: a template marks the turns, a state machine checks their order.

A template says how a turn is written, which roles are trained on, and which role may follow
which. Each chat becomes a list of text segments, each with a flag that says whether the model
learns from it; joined, they are the training text. Control strings inside texts are escaped, so
no text can open or close a turn, and ``read_chats`` gets every text back as it was. Everything
is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored


@dataclass(frozen=True)
class Template:
    """``start``, role, line break, text and ``stop`` make a turn; both marks begin with ``<|``.

    ``order`` is the state machine: from a state, a role leads to the next state. A chat whose
    next role leads nowhere is out of order; one that ends in a state of ``complete`` is whole.
    """

    start: str
    stop: str
    trained: tuple[str, ...]
    first: str
    order: dict[tuple[str, str], str]
    complete: tuple[str, ...]


CHAT = Template(
    start="<|im_start|>",
    stop="<|im_end|>\n",
    trained=("assistant",),
    first="empty",
    order={
        ("empty", "system"): "instructed",
        ("empty", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    complete=("answered",),
)

#: Written in a role as the code beside it, in this order; read back in the opposite order.
ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def _escaped(text: Column) -> Column:
    """``<|`` gets a backslash in between, and one more where a text has some there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_codes(role: Column, back: bool = False) -> Column:
    for plain, code in reversed(ROLE_CODES) if back else ROLE_CODES:
        role = F.replace(role, F.lit(code if back else plain), F.lit(plain if back else code))
    return role


def _checked(turns: Column, template: Template) -> Column:
    """The state after the last turn (empty once out of order) and the number of turns before that."""
    steps = F.create_map(*[F.lit(x) for (state, role), to in template.order.items() for x in (f"{state}/{role}", to)])

    def step(at: Column, turn: Column) -> Column:
        state = F.coalesce(F.try_element_at(steps, F.concat(at["state"], F.lit("/"), turn["role"])), F.lit(""))
        return F.struct(state.alias("state"), (at["good"] + (state != "").cast("int")).alias("good"))

    return F.aggregate(turns, F.struct(F.lit(template.first).alias("state"), F.lit(0).alias("good")), step)


def format_chats(
    turns: DataFrame, template: Template = CHAT, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each chat: ``conv_id``, ``segments`` (``text``, ``loss``), ``broken_at`` and ``complete``.

    ``broken_at`` is the zero-based place of the first turn out of order, null if there is none;
    such chats are formatted like all others, so filter on it to leave them out. Turns go by
    ``turn_col``, those without a number last, equal ones by role and text; repeated rows are
    turns of their own. Null texts and roles are empty; chats without an id are one chat. A chat
    is one row of the result, so it has to fit in a task, as a document has. Other columns are
    left out. An empty table gives an empty result.
    """
    number = F.col(turn_col)
    turn = F.struct(
        number.isNull().alias("unnumbered"), number.alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.start), _role_codes(t["role"]), F.lit("\n")), F.lit(False)),
        segment(_escaped(t["text"]), t["role"].isin(*template.trained)),
        segment(F.lit(template.stop), F.lit(False)))))
    checked = chats.select("conv_id", segments.alias("segments"), F.size("turns").alias("n"), _checked(F.col("turns"), template).alias("order"))
    return checked.select(
        "conv_id", "segments", F.when(F.col("order.good") < F.col("n"), F.col("order.good")).alias("broken_at"),
        F.col("order.state").isin(*template.complete).alias("complete"))


def read_chats(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """``formatted`` with its joined ``text``, the ``turns`` (``role``, ``text``) read from it, and the ``learned`` text."""
    text = F.array_join("segments.text", "")
    blocks = F.slice(F.split("text", "\\Q" + template.start + "\\E"), 2, F.size("segments"))  # nothing stands before the first mark

    def turn(block: Column) -> Column:
        head = F.instr(block, "\n")
        body = F.substring(block, head + 1, F.length(block) - head - len(template.stop))
        return F.struct(_role_codes(F.substring(block, F.lit(1), head - 1), back=True).alias("role"), _unescaped(body).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescaped(s["text"]))
    return formatted.withColumn("text", text).withColumns({"turns": F.transform(blocks, turn), "learned": F.array_join(learned, "")})


def chat_checksums(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Formats chats, writes them as a table, and sums up what reading that table gives back.

    For each chat: the number of turns and a digest of their roles and texts, the length and digest of the
    text that the model learns from, the length of the training text, and the outcome of the order check.
    Odd rows are treated as ``format_chats`` says.
    """
    back = read_chats(stored(format_chats(turns, template), "chats"), template)
    line = F.lit("\n")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "broken_at", "complete")
