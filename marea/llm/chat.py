"""Chat formatting: turns with typed content parts become one training text.

A turn's content is a list of parts: text, image, audio or document. A
visitor turns each part into text. Text is escaped; an attachment becomes a
placeholder for every token it will take, and is listed beside the text.

    <turn:user>look <image/><image/></turn>
    <turn:assistant>a cat &lt; a dog</turn>

Escaped text never holds a `<`, so control strings inside a turn stay text and
the formatted chat can be read back exactly. All of it is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTENT = "array<struct<type:string,text:string,ref:string,tokens:int>>"
ATTACHMENTS = ("image", "audio", "document")
TURN_END = "</turn>\n"


def text_content(text: Column) -> Column:
    """Content that is a single text part; a null text is an empty one."""
    return F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def escape(text: Column) -> Column:
    for raw, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for raw, safe in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def _token_count(part: Column) -> Column:
    """Tokens an attachment takes: one where the count is missing or below one."""
    return F.greatest(F.coalesce(part["tokens"], F.lit(1)), F.lit(1))


def _visit(part: Column) -> Column:
    """A part as text. A part of unknown or missing type counts as text."""
    out = escape(F.coalesce(part["text"], F.lit("")))
    for kind in ATTACHMENTS:
        out = F.when(part["type"] == kind, F.repeat(F.lit(f"<{kind}/>"), _token_count(part))).otherwise(out)
    return F.coalesce(out, F.lit(""))


def _attachments(content: Column) -> Column:
    return F.transform(F.filter(content, lambda p: p["type"].isin(*ATTACHMENTS)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), _token_count(p).alias("tokens")))


def format_chats(turns: DataFrame) -> DataFrame:
    """Per conversation of `turns` (conv_id, turn, role, content, any other
    columns): conv_id, formatted, loss_spans and attachments.

    `loss_spans` lists (start, length), in code points from 1, of what the
    assistant says: the part of the text that training counts. `attachments`
    lists type, reference and token count in the order of the placeholders.

    Turns follow their number, a missing one first; ties are ordered by role
    and text. A missing role or content is an empty one. Repeated rows are
    repeated turns. Rows without conv_id form one conversation.
    """
    content = F.coalesce(F.col("content").cast(CONTENT), F.array().cast(CONTENT))
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(content, _visit), "").alias("body"), _attachments(content).alias("files"))
    chats = said.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "body", "files"))).alias("turns"))

    def piece(t: Column) -> Column:
        head = F.concat(F.lit("<turn:"), escape(t["role"]), F.lit(">"))
        return F.struct(
            F.concat(head, t["body"], F.lit(TURN_END)).alias("text"), F.length(head).alias("before"),
            F.length(t["body"]).alias("length"), (t["role"] == "assistant").alias("learned"))

    def place(done: Column, p: Column) -> Column:
        span = F.struct((done["at"] + p["before"]).alias("start"), p["length"].alias("length"))
        return F.struct(
            (done["at"] + p["before"] + p["length"] + F.lit(len(TURN_END))).alias("at"),
            F.when(p["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return chats.select("conv_id", F.transform("turns", piece).alias("pieces"),
                        F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments")).select(
        "conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"),
        F.aggregate("pieces", start, place)["spans"].alias("loss_spans"), "attachments")


def read_chats(chats: DataFrame) -> DataFrame:
    """Reads formatted chats back: conv_id, turns (role, text) and the texts
    under the loss spans. Placeholders stay in the text as they are."""
    pieces = F.filter(F.split("formatted", TURN_END), lambda p: p != "")
    return chats.select(
        "conv_id",
        F.transform(pieces, lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len("<turn:") + 1, 1 << 30), ">", 1)).alias("role"),
            unescape(F.substring(p, F.instr(p, ">") + 1, F.length(p))).alias("text"))).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(
            F.substring(F.col("formatted"), s["start"], s["length"]))).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What formatted chats hold once read back, as counts and SHA-256 digests,
    to compare with the source turns without moving the texts."""
    learned = F.array_join("learned", "")
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")
