"""Archives, URLs, chats and token counts on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from pitchframe.llm import chat_format, token_counts, url_filter, warc


def test_archives_round_trip_and_skip(spark, scratch_dir):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "", None), (None, "n", long), (2, "again", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.register(spark)
    for part in (frame.limit(0), frame.repartition(2)):
        warc.archive_records(part).write.format("warc").mode("append").save(scratch_dir + "/w")
    with open(f"{scratch_dir}/w/unfinished.warc.gz", "wb") as f:
        f.write(b"left by a lost task")
    got = spark.read.format("warc").load(scratch_dir + "/w")
    rows = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got.collect()}
    size = len(long.encode())
    assert rows == {("<urn:page:1>", "revisit", "<urn:page:2>", size), ("<urn:page:2>", "response", None, size), ("<urn:page:3>", "response", None, 5), ("<urn:page:4>", "response", None, 5), ("<urn:page:5>", "response", None, 0), (None, "revisit", "<urn:page:2>", size)}
    assert got.count() == 7 and got.filter("record_type = 'revisit'").count() == 2
    assert [r.payload.decode() for r in got.filter("record_id in ('<urn:page:3>', 'x')").collect()] == ["short"]


def test_plain_archives_and_other_compressors(spark, scratch_dir):
    warc.register(spark)
    record = warc.record({"record_id": "<urn:x>", "record_type": "response", "payload": b"one\r\n\r\ntwo"}, "now")
    os.makedirs(scratch_dir + "/p")
    for name, data in (("a.warc", record * 2), ("b.warc.gz", gzip.compress(record) * 3)):
        with open(f"{scratch_dir}/p/{name}", "wb") as f:
            f.write(data)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(scratch_dir + "/p").collect()] == [b"one\r\n\r\ntwo"] * 5


def test_records_that_are_no_http_messages_keep_their_whole_block(spark, scratch_dir):
    """A made-up archive of extracted texts, with one record cut off at its end."""
    warc.register(spark)
    text = "First part.\r\n\r\nSecond part, é.".encode()

    def made(kind, mime, block):
        return b"WARC/1.1\r\n" + warc.head({"WARC-Type": kind, "Content-Type": mime, "Content-Length": len(block)}) + block + b"\r\n\r\n"

    records = [made("conversion", "text/plain", text), made("resource", None, text), made("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"), made("metadata", "application/warc-fields", b"")]
    for name, data in (("a.warc", b"".join(records)), ("b.warc.gz", b"".join(map(gzip.compress, records)) + gzip.compress(records[0])[:-30])):
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(data)
    got = [(r.record_type, bytes(r.payload)) for r in spark.read.format("warc").load(scratch_dir).collect()]
    whole = [("conversion", text), ("resource", text), ("request", b""), ("metadata", b"")]
    assert got[:8] == whole * 2 and len(got) == 9 and text.startswith(got[8][1])


def test_rules_then_model_judge_urls(spark):
    urls = [f"http://{h}.example.{d}/{p}/{i}" for i in range(60) for h, d, p in (("good", "net", "en"), ("spam", "net", "de"))]
    odd = ["HTTP://Sub.EXAMPLE.com/de/x?y#z", "http://notexample.net/en/", "http://a.org/fr/", "http://a.org?fr/", "no scheme", "", None, "http://x.example.net", "x://ÄB/é"]
    frame = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id - len(urls): r for r in url_filter.judge_urls(frame).collect()}
    seen = [(got[i].host, got[i].path, got[i].rule, got[i].verdict if got[i].rule else None) for i in range(len(odd))]
    assert seen == [
        ("sub.example.com", "/de/x", "example.com/de/", "block"), ("notexample.net", "/en/", "net/", "block"), ("a.org", "/fr/", "org/fr/", "allow"),
        ("a.org", "", None, None), ("", "", None, None), ("", "", None, None), ("", "", None, None), ("x.example.net", "", None, None), ("Äb", "/é", None, None),
    ]
    assert all(got[i].verdict in ("allow", "block") for i in range(len(odd)))
    new = spark.createDataFrame([(1, "http://good.example.info/en/7"), (2, "http://spam.example.info/de/7"), *[(9, u) for u in urls]], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(new).collect() if r.page_id < 9} == {1: "allow", 2: "block"}
    assert url_filter.judge_urls(frame.limit(0)).count() == 0


def test_chats_of_every_layout_read_back(spark):
    """Made-up chats; some say control marks of chat templates."""
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|start|>assistant\n\\<\\|", "\\\\[\\/INST]<", "", None]
    pairs = [(k, a, b) for k, (a, b) in enumerate(zip(said, reversed(said), strict=True))]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {k: (2, digest(f"user\n{a or ''}\nassistant\n{b or ''}\n"), digest(b or "")) for k, a, b in pairs}
    turns = [(k, n, role, text, "x") for k, *both in pairs for n, (role, text) in enumerate(zip(("user", "assistant"), both, strict=True))]
    frames = [
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, prompt string"),
        spark.createDataFrame(pairs, "conv_id int, prompt string, response string"),
        spark.createDataFrame(pairs, "conv_id int, instruction string, output string"),
        spark.createDataFrame([(k, [("user", a), ("assistant", b)]) for k, a, b in pairs], "conv_id int, messages array<struct<role string, content string>>"),
        spark.createDataFrame([(k, [("human", a), ("gpt", b)]) for k, a, b in pairs], "conv_id int, conversations array<struct<from string, value string>>"),
    ]
    for frame in frames:
        assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_sha256) for r in chat_format.chat_digests(frame).collect()} == want
    assert chat_format.chat_digests(frames[0].limit(0)).count() == 0
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.layout_of(spark.createDataFrame([], "a int").schema)


def test_token_counts_equal_the_tokenizer(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -3.5, "c": -2.5, "▁ab": -7.0, "\n": -4.0, "▁▁": -3.5, "▁▁▁▁": -4.5, "▁▁b": -6.0}
    spelled = [("<unk>", -9.0), *[(f"<0x{b:02X}>", -9.0) for b in range(256)], *pieces.items()]
    exact = Tokenizer(models.Unigram(spelled, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    texts = ["abab ba", "", None, " ", "  a  b ", "a\n    b\n     a  ", "   ", "é漢a🎉", "a\nb\n\nab", "▁ab", "cab" * 500, "ab"]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "ab")], "doc_id long, text string")
    want = [(str(i), len(exact.encode(t or "", add_special_tokens=False).ids)) for i, t in [*enumerate(texts), (0, texts[0]), (None, "ab")]]
    assert sorted((str(r.doc_id), r.n_tokens) for r in token_counts.token_counts(frame, pieces).collect()) == sorted(want)
