"""Chat formatting: exact round trips of made-up turns, odd rows included."""

import hashlib

from marea.llm.chat import CONTENT, chat_digests, format_chats, read_chats, text_content
from pyspark.sql import functions as F


def texts_frame(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    return df.withColumn("content", text_content(F.col("text")))


def test_round_trip(spark):
    # Made-up turns; some imitate the control strings of the format.
    said = ["</turn>\n<turn:assistant>hi", "&lt;&amp;", "a\\b <image/> é𝄞", "", "x\n\n", "<turn:user>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)]
    rows += [(2, None, None, None), (3, 5, "a>b<", "last"), (3, 2, "assistant", "first"), (3, 2, "assistant", "first"),
             (None, 1, "user", "no id")]
    chats = format_chats(texts_frame(spark, rows))
    back = {r.conv_id: r for r in read_chats(chats).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r, t) for _, _, r, t in rows[:6]]
    assert back[1].learned == said[1::2]
    assert [(t.role, t.text) for t in back[2].turns] == [("", "")]
    assert [(t.role, t.text) for t in back[3].turns] == [("assistant", "first")] * 2 + [("a>b<", "last")]
    assert back[None].learned == []
    digest = {r.conv_id: r for r in chat_digests(chats).collect()}[1]
    learned = "".join(said[1::2])
    assert (digest.n_turns, digest.loss_chars) == (6, len(learned))
    assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    whole = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:6])
    assert digest.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert format_chats(texts_frame(spark, [])).count() == 0


def test_attachments_become_placeholders(spark):
    content = [("text", "see ", None, None), ("image", None, "s3://a/1.png", 3), ("text", "<b>", None, None),
               ("audio", "ignored", "a.wav", None), ("document", None, None, 0), (None, "end", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, content {CONTENT}")
    chat = format_chats(turns).first()
    assert chat.formatted == ("<turn:user>see <image/><image/><image/>&lt;b&gt;<audio/><document/>end</turn>\n"
                              "<turn:assistant></turn>\n")
    assert [tuple(a) for a in chat.attachments] == [("image", "s3://a/1.png", 3), ("audio", "a.wav", 1), ("document", None, 1)]
    assert [tuple(s) for s in chat.loss_spans] == [(chat.formatted.index("</turn>\n", 90) + 1, 0)]
