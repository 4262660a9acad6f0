"""A losslessly parseable chat template, implemented with built-in Spark functions.

A conversation is ``<s>`` followed by ``<|role|>``, a newline, the text and ``</s>`` for each turn.
A control string inside a text or role is escaped by inserting a backslash after its first
character, in addition to any backslashes already there. All other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    instr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from deckwise.llm.frames import sanitize_text
from deckwise.llm.reply_trees import select_best_branches

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
END_OF_TURN = "</s>"
# The template's own markers, and the instruction markers that many tokenizers treat as special.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"

_BRANCH_KEY = ["conv_id", "branch"]
_PAGE_CHARS = 1024


def _control_string_pattern(suffix: str) -> str:
    """Build a regex matching a control string's first character (group 1), then ``suffix``."""
    first_chars = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    alternatives = (
        rf"(?<={re.escape(c[0])})\\*+{re.escape(c[1:])}" for c in CONTROL_STRINGS
    )
    return f"([{first_chars}])(?={'|'.join(alternatives)}){suffix}"


def escape(text: Column) -> Column:
    """Escape every control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_string_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    return regexp_replace(text, _control_string_pattern(r"\\"), "$1")


def format_trees(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Format each reply tree's best branches; see ``select_best_branches``, ``format_branches``."""
    return format_branches(select_best_branches(messages, branches_per_tree))


def format_branches(turns: DataFrame) -> DataFrame:
    """Build one training example per ``conv_id`` and ``branch``, ordering turns by ``position``.

    The output has both key columns, ``branch_score``, ``text`` and ``loss_mask``: the zero-based
    ``start`` and ``length``, in code points, of each assistant text. A null role or text is treated
    as empty. An example is a single string, so each branch (but not each tree) must fit in a row.
    """
    header = concat(lit(ROLE_OPEN), escape(sanitize_text("role")), lit(ROLE_CLOSE))
    escaped_turns = turns.select(
        *_BRANCH_KEY,
        "branch_score",
        "position",
        col("role").eqNullSafe(TRAINED_ROLE).alias("trained"),
        header.alias("header"),
        escape(sanitize_text()).alias("body"),
    )
    turn_text = concat("header", "body", lit(END_OF_TURN))
    cumulative_length = F.sum(F.length(turn_text)).over(
        Window.partitionBy(*_BRANCH_KEY).orderBy("position")
    )
    length = F.length("body")
    start = len(BEGIN) + cumulative_length - len(END_OF_TURN) - length
    span = when(col("trained"), struct(start.alias("start"), length.alias("length")))
    return (
        escaped_turns.withColumn(
            "turn", struct("position", turn_text.alias("piece"), span.alias("span"))
        )
        .groupBy(*_BRANCH_KEY, "branch_score")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            *_BRANCH_KEY,
            "branch_score",
            concat(lit(BEGIN), array_join("turns.piece", "")).alias("text"),
            array_compact("turns.span").alias("loss_mask"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        after_open = turn.substr(
            instr(turn, ROLE_OPEN) + len(ROLE_OPEN), F.length(turn)
        )
        parts = split(after_open, re.escape(ROLE_CLOSE), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, re.escape(END_OF_TURN)), ""), parse_turn)


def extract_masked_texts(text: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask.

    Spark finds a code point offset by scanning from the start of the string, so the text is first
    split into fixed-size pages. This keeps the cost linear for very long conversations.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        page_index = floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        span_pages = F.slice(
            pages, page_index + 1, ceil((offset + span["length"]) / _PAGE_CHARS)
        )
        return unescape(
            substring(array_join(span_pages, ""), offset + 1, span["length"])
        )

    # Bind the pages to a lambda argument so the text is split once rather than once per span.
    wrapped_pages = array(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    )
    return transform(
        wrapped_pages,
        lambda pages: transform(loss_mask, lambda span: extract_span(span, pages)),
    )[0]


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of formatted examples, to audit them against their source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover all loss mask spans, concatenated without a separator.
    """
    text = col("text")
    return examples.select(
        "conv_id",
        "branch",
        parse_turns(text).alias("turns"),
        array_join(extract_masked_texts(text, col("loss_mask")), "").alias("trained"),
        F.length(text).cast("long").alias("formatted_chars"),
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"""sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)
            AS turns_sha256""",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "branch",
    )
