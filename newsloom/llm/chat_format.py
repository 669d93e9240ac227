"""Conversations as training text: one formatted text per conversation, with the ranges to learn from."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsloom.llm.chat_template import compile_template, unescape
from newsloom.session import ship_package

#: Every control mark starts with ``<``, which the escape filter keeps out of roles and texts.
TURNS_TEMPLATE = (
    "{% for message in messages %}<turn>{{ message.role | escape }}<text>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}")
_TURN = re.compile(r"<turn>((?:[^\\<]++|\\.)*+)<text>((?:[^\\<]++|\\.)*+)</turn>\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn in a text written with :data:`TURNS_TEMPLATE`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``(<id_col>, formatted, loss_spans)``.

    The template sees ``messages``, a list of mappings with ``role`` and
    ``text``, in the order of ``turn_col`` (nulls first); turns with the same
    number follow in the order of their roles and texts, and repeated rows are
    repeated turns.  A null role or text is empty.  Rows without an id form one
    conversation.  ``loss_spans`` holds the start and end, in characters of
    ``formatted``, of each text in a generation block.

    Rows meet by id and are sorted on disk if need be; a task holds the
    conversation it is writing and no other.
    """
    ship_package(turns.sparkSession)
    compile_template(template)  # a template that is not well formed fails here, not in a task

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        current, messages = None, []

        def rendered(finished: list) -> pd.DataFrame:
            pages = [(key, render({"messages": said})) for key, said in finished]
            return pd.DataFrame({
                "id": pd.array([key for key, _ in pages], dtype=object), "formatted": [p.text for _, p in pages],
                "loss_spans": [[{"start": a, "end": b} for a, b in p.generated] for _, p in pages]})

        for batch in batches:
            finished = []
            for key, role, text in zip(batch["id"], batch["role"], batch["text"]):
                key = None if pd.isna(key) else key
                if current is None or current[0] != key:
                    if current is not None:
                        finished.append((current[0], messages))
                    current, messages = (key,), []
                messages.append({"role": role or "", "text": text or ""})
            if finished:
                yield rendered(finished)
        if current is not None:
            yield rendered([(current[0], messages)])

    rows = turns.select(F.col(id_col).cast("string").alias("id"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    kind = turns.schema[id_col].dataType.simpleString()
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInPandas(write, "id string, formatted string, loss_spans array<struct<start int, end int>>") \
                  .select(F.col("id").cast(kind).alias(id_col), "formatted", "loss_spans")


def read_back(formatted, loss_spans):
    """Turns and loss text as read from formatted conversations: a struct column.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed per
    turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
    spans; ``formatted_chars``.
    """

    @pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marks in zip(texts, spans):
            turns = read_turns(text)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(unescape(text[m["start"]:m["end"]]) for m in marks)
            rows.append((len(turns), _sha256(said), len(learned), _sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return read(formatted, loss_spans)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
