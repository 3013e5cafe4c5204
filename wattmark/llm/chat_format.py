"""Rendering conversations in a chat template that reads back, with built-in functions only.

The grammar is `begin (open body close)*`, where a body holds no control string. Each turn is
rendered as it is, parsed again and compared with its source. If they differ, it is rendered with
more and more of its content escaped until they are identical. Ordinary text is therefore never
touched, and no text can end its turn or pose as another.

To escape a control string, a backslash is put after its first character. That also keeps a
tokenizer from seeing the special token in it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmark.llm.columns import indices, let, text_or_empty, with_struct_fields

# How many backslashes may already follow the first character of a string that gets one more: first
# none, for the control strings, and then any, for text that would be mistaken for an escaped one.
ESCAPE_LEVELS = ("", r"\\*")


@dataclass(frozen=True)
class ChatTemplate:
    """The marks of a template, as (role, open, close), and the role whose text is learned.

    Any other role is marked with `other`, and named on the first line of the body. Every mark needs
    two or more characters.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM]", "[/SYSTEM]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    learned_role: str = "assistant"

    @property
    def controls(self) -> list[str]:
        marks = {
            self.begin,
            *self.other,
            *(mark for _, *pair in self.roles for mark in pair),
        }
        return sorted(marks, key=lambda mark: (-len(mark), mark))

    def frame(self, role: Column) -> Column:
        """What stands before and after the text of a turn, as `head` and `foot`."""

        def around(head: Column, foot: str) -> Column:
            return F.struct(head.alias("head"), F.lit(foot).alias("foot"))

        named = F.concat(F.lit(self.other[0]), F.url_encode(role), F.lit("\n"))
        known = (
            F.when(role == name, around(F.lit(head), foot))
            for name, head, foot in self.roles
        )
        return F.coalesce(*known, around(named, self.other[1]))

    def escape(self, text: Column, level: str) -> Column:
        """The text with a backslash added to the strings that one of `ESCAPE_LEVELS` covers."""
        places = (
            f"(?<={re.escape(c[0])})(?={level}{re.escape(c[1:])})"
            for c in self.controls
        )
        return F.regexp_replace(text, "|".join(places), r"\\")

    def unescape(self, text: Column) -> Column:
        """The text with one backslash taken out of every escaped control string."""
        places = (
            rf"(?<={re.escape(c[0])}\\)(?=\\*{re.escape(c[1:])})" for c in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(places)})", "")

    def parse(self, formatted: Column) -> Column:
        """The turns (`role`, `text`) of a formatted text; null if it breaks the grammar."""
        control = "|".join(map(re.escape, self.controls))

        def turn(role: Column, body: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(body).alias("text"))

        def read_turn(opening: Column, body: Column, closing: Column) -> Column:
            def is_between(head: str, foot: str) -> Column:
                return (opening == head) & (closing == foot)

            name = F.substring_index(body, "\n", 1)
            rest = F.substr(body, F.instr(body, "\n") + 1)
            return F.coalesce(
                *(
                    F.when(is_between(*pair), turn(F.lit(role), body))
                    for role, *pair in self.roles
                ),
                F.when(
                    is_between(*self.other) & body.contains("\n"),
                    turn(F.try_url_decode(name), rest),
                ),
            )

        def read(marks: Column, gaps: Column) -> Column:
            turns = F.transform(
                indices(F.floor((F.size(marks) - 1) / 2)),
                lambda i: read_turn(
                    marks[2 * i + 1], gaps[2 * i + 2], marks[2 * i + 2]
                ),
            )
            outside = F.filter(
                gaps, lambda gap, i: ((i == 0) | (i % 2 == 1)) & (gap != "")
            )
            has_begun = F.get(marks, 0) == self.begin
            is_framed = has_begun & (F.size(marks) % 2 == 1) & (F.size(outside) == 0)
            return let(
                turns,
                lambda t: F.when(is_framed & F.forall(t, lambda x: x.isNotNull()), t),
            )

        def lex(text: Column) -> Column:
            marks = F.regexp_extract_all(text, F.lit(control), 0)
            gaps = F.split(text, control)
            return let(marks, lambda m: let(gaps, lambda g: read(m, g)))

        return let(formatted, lex)


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each turn's `head`, `body` and `foot`, which together parse back to its role and text.

    `escape_level` is 0 if the text stands as it is. A null role or text counts as an empty one. The
    job fails if the template is so ambiguous that no escaping makes a turn read back.
    """
    role = F.make_valid_utf8(F.coalesce("role", F.lit("")))
    text = F.make_valid_utf8(text_or_empty())
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def verified(turn: Column) -> Column:
        rendered = F.concat(F.lit(template.begin), turn.head, turn.body, turn.foot)
        return F.when(template.parse(rendered) == source, turn)

    def attempt(accepted: Column, level: Column) -> Column:
        escaped = (
            F.when(level == n, template.escape(text, e))
            for n, e in enumerate(ESCAPE_LEVELS, 1)
        )
        turn = template.frame(role).withField("body", F.coalesce(*escaped, text))
        return F.coalesce(
            accepted, let(turn.withField("escape_level", level), verified)
        )

    rendered = F.aggregate(
        indices(F.lit(len(ESCAPE_LEVELS) + 1)),
        F.lit(None).cast(
            "struct<head string, foot string, body string, escape_level int>"
        ),
        attempt,
        lambda accepted: F.coalesce(
            accepted, F.raise_error("The chat template is ambiguous")
        ),
    )
    return with_struct_fields(turns, rendered)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """From (conv_id, turn, role, text), one row per conversation with these columns:

    - `conv_id`, and `part`, which is 0 unless `part_turns` is given;
    - `formatted`: the turns in the template;
    - `loss_spans`: where the learned role's texts lie in it, as UTF-8 `start` and `length`;
    - `n_escaped`: how many turns needed escaping.

    Turns go by number, null last, and then by role and text. Repeated rows are repeated turns, rows
    with a null `conv_id` form one conversation, and other columns are ignored. A conversation is
    one text and must fit in a row. Where some do not, `part_turns` cuts them into parts of that
    many turn numbers, which are formatted independently.
    """
    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0).cast("long")
    rendered = render_turns(
        turns.select("conv_id", part.alias("part"), "turn", "role", "text"), template
    )
    in_order = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    whole = F.concat("head", "body", "foot")
    end = len(template.begin.encode()) + F.sum(F.octet_length(whole)).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.octet_length("body")
    span = F.struct(
        (F.col("end") - F.octet_length("foot") - length).alias("start"),
        length.alias("length"),
    )
    learned_span = F.when(F.col("role") == template.learned_role, span)
    texts = F.sort_array(F.collect_list(F.struct("end", whole.alias("whole")))).whole
    return (
        rendered.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.concat_ws("", F.lit(template.begin), texts).alias("formatted"),
            F.sort_array(F.collect_list(learned_span)).alias("loss_spans"),
            F.count_if(F.col("escape_level") > 0).alias("n_escaped"),
        )
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add what `formatted` and `loss_spans` say: the `turns`, and the unescaped `loss_texts`."""

    def under_mask(data: Column) -> Column:
        return F.transform(
            "loss_spans",
            lambda span: template.unescape(
                F.substring(data, (span.start + 1).cast("int"), span.length).cast(
                    "string"
                )
            ),
        )

    turns = template.parse(F.col("formatted"))
    loss_texts = let(F.col("formatted").cast("binary"), under_mask)
    return with_struct_fields(
        formatted, F.struct(turns.alias("turns"), loss_texts.alias("loss_texts"))
    )
