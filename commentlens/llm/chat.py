"""Chat transcripts rebuilt from an event log and rendered for training.

A chat service logs what happens, not what the conversation ends up as: answers
arrive in streamed deltas, users edit their messages, and answers are
regenerated.  Folding the events of a message in order gives its final text.
Messages are then written in a template of control strings, with the assistant's
text marked as what the model is trained to say.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"
#: Events that make a message anew, dropping what came before them.
ANEW = ("edit", "regenerate")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conversation``, ``message``, ``role``, ``text``.

    ``events`` has ``conversation``, ``message`` (the message's place in the
    conversation), ``sequence`` (order of events), ``kind``, ``role`` and
    ``text``.  A ``delta`` adds its text; an ``edit`` or ``regenerate`` drops
    the message's text so far and starts with its own.  Other kinds only create
    the message.  The role is the last one given, empty if none is.  Null texts
    are empty; events of equal sequence are taken in the order of kind, role
    and text.  Events are folded per message, so a very long conversation is
    spread over many tasks.
    """
    event = F.struct("sequence", "kind", "role", "text")
    grouped = events.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"),
        F.max(F.when(F.col("kind").isin(*ANEW), F.struct("sequence", "kind", "role", "text"))).alias("anew"))
    live = F.filter("events", lambda e: e["kind"].isin("delta", *ANEW) & (F.col("anew").isNull() | (F.struct(
        e["sequence"], e["kind"], e["role"], e["text"]) >= F.col("anew"))))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return grouped.select("conversation", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                          F.array_join(F.transform(live, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def escape(text: Column) -> Column:
    """Break control strings in a text: one more backslash goes between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: Column) -> Column:
    """A role on one line: backslashes are doubled and line ends written as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: str) -> str:
    """The role before ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """One formatted text per conversation: ``conversation``, ``formatted``, ``loss_spans``.

    ``loss_spans`` lists ``start`` and ``end`` (exclusive), in characters, of the
    texts of the role to train on.  Messages are in the order of ``message``,
    then role and text.
    """
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    parts = messages.select("conversation", F.struct("message", "role", "text").alias("place"), (F.col("role") == trained).alias("trained"),
                            head.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit(END + "\n"))
    before = Window.partitionBy("conversation").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (parts.withColumn("piece", piece)
              .withColumn("start", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)) + F.length("head"))
              .withColumn("span", F.when(F.col("trained"), F.struct("start", (F.col("start") + F.length("body")).alias("end")))))
    ordered = F.sort_array(F.collect_list(F.struct("start", "piece")))
    return placed.groupBy("conversation").agg(
        F.array_join(F.transform(ordered, lambda x: x["piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted texts.

    Returns ``conversation``, ``n_turns``, ``turns_sha256`` (of role, line end,
    text, line end per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped
    text under the loss spans) and ``formatted_chars``, to check a formatted
    corpus against its source.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                turns = parse(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["conversation"], *map(pa.array, columns, kinds)],
                                             ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = rendered.schema["conversation"].dataType.simpleString()
    return rendered.select("conversation", "formatted", "loss_spans").mapInArrow(
        run, f"conversation {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
