"""Languages, secrets, personal data and chat formats.  All secrets, identifiers and chat turns are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import random
import re
import tarfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import chat, language, personal_data, secret_scan
from tests.llm.rows import documents, odd_rows

TONGUES = {"xa": ["kala", "mika", "tolo", "suri"], "yb": ["brecht", "strom", "wicht", "grund"], "zc": ["oui", "eaux", "soie", "joue"]}


def _speech(lang: str, n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(TONGUES[lang]) for _ in range(n))


def _labelled(spark, n=120):
    rows = [(i, _speech(lang := sorted(TONGUES)[i % 3], 5 + i % 40, i), lang, "s", 0) for i in range(n)]
    rows += [(1000, None, "xa", "s", 0), (1001, "12 !? 34", None, "s", 0), (1002, "", None, None, None), (None, "strom wicht", None, "s", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_held_out_documents_are_recognised(spark):
    docs = _labelled(spark)
    truth = {r.doc_id: r.lang for r in docs.collect()}
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    held_out = [i for i in range(120) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert [i for i in range(120) if got[i].held_out] == held_out
    assert all(got[i].lang_pred == truth[i] and 0 < got[i].score <= 1 for i in held_out)
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[None].lang_pred == "yb"
    assert language.drop_unidentified(docs).count() == 121


def test_mixtures_name_their_languages_by_share(spark):
    model = language.train_language_model(_labelled(spark))
    found = model.mixture(_speech("xa", 300, 1) + " " + _speech("yb", 100, 2))
    assert list(found) == ["xa", "yb"] and found["xa"] > 0.55


def test_nothing_to_learn_from(spark):
    docs = documents(spark, odd_rows())
    assert {r.lang_pred for r in language.identify_languages(docs).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    texts = {1: "kala mika", 2: None, 3: "12 !? 34", 4: "", 5: "7 é", 6: "文", 7: "🙂"}
    docs = documents(spark, [(i, t, "a") for i, t in texts.items()])
    assert {r.doc_id for r in language.drop_unidentified(docs).collect()} == {1, 5, 6}


SECRET = "password = hunter2hunter2"


def _percent(text: str) -> str:
    return "".join(f"%{b:02x}" for b in text.encode())


def _base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


@pytest.mark.parametrize(
    "hidden",
    [
        SECRET,
        _percent(SECRET),
        _percent(_percent(SECRET)),
        _base64(SECRET.encode()),
        _base64(gzip.compress(SECRET.encode())),
        _base64(_percent(SECRET).encode()),
        _percent(_base64(zlib.compress(_base64(SECRET.encode()).encode()))),
        SECRET.replace("w", "\\u0077"),
    ],
)
def test_secrets_under_layers_are_found_where_they_stand(hidden):
    text = f"ünder {hidden} after"
    assert ("assign", 6, 6 + len(hidden)) in secret_scan.find_secrets(text)
    assert secret_scan.redacted(text) == "ünder [SECRET] after"


def _tar_gz(content: bytes) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        (info := tarfile.TarInfo("settings")).size = len(content)
        tar.addfile(info, io.BytesIO(content))
    return out.getvalue()


@pytest.mark.parametrize(
    "content",
    [
        _tar_gz(SECRET.encode()), SECRET.encode("utf-16"), SECRET.encode("utf-16-le"), f"文 {SECRET}".encode("utf-16-be"), SECRET.encode("utf-8-sig"), f"caf\xe9 {SECRET}".encode("latin-1"),
    ],
)
def test_secrets_in_content_that_is_no_plain_text(content):
    hidden = _base64(content)
    assert ("assign", 6, 6 + len(hidden)) in secret_scan.find_secrets(f"under {hidden} after")


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"first") + gzip.compress(SECRET.encode()),
        bz2.compress(b"first") + bz2.compress(SECRET.encode()),
        gzip.compress(b"first") + b" then plain " + SECRET.encode(),
        b"plain, then " + bz2.compress(SECRET.encode()) + b" and more",
        zlib.compress(b"first") + zlib.compress(SECRET[:9].encode()) + zlib.compress(SECRET[9:].encode()),
        gzip.compress(lzma.compress(b"first") + gzip.compress(gzip.compress(SECRET.encode()))),
        gzip.compress(SECRET.encode() + random.Random(3).randbytes(999))[:200],
        b"x\x01 no stream " + SECRET.encode(),
        gzip.compress(gzip.compress(b" " * (80 << 20) + SECRET.encode()), 1),
    ],
    ids=["gzip twice", "bzip2 twice", "text behind", "text before", "cut in two", "nested", "damaged", "none", "far behind"],
)
def test_secrets_anywhere_in_packed_content(content):
    hidden = _base64(content)
    assert ("assign", 6, 6 + len(hidden)) in secret_scan.find_secrets(f"under {hidden} after")


def test_very_many_streams_within_streams():
    content = SECRET.encode()
    for _ in range(90):
        content = zlib.compress(content)
    assert secret_scan.find_secrets(_base64(content))


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_secrets_in_wrapped_base64(width, newline):
    noise = random.Random(5).randbytes(300).hex(" ")
    for content in (b"-" * (width * 3 // 4 - 9) + SECRET.encode(), gzip.compress(f"{noise} {SECRET}".encode())):
        code = _base64(content)
        hidden = newline.join(code[i : i + width] for i in range(0, len(code), width))
        assert ("assign", 6, 6 + len(hidden)) in secret_scan.find_secrets(f"under {hidden}{newline}after that")


def test_secrets_in_base64_after_a_path():
    for path in ("v1/", "com/v1/", "a/", "ab/c/"):
        text = f"see {path}{_base64(SECRET.encode())}"
        assert secret_scan.find_secrets(text) == [("assign", 4, len(text))]


def test_plain_secrets_hand_cases():
    found = {text: list(secret_scan.plain_secrets(text)) for text in ("token=short", "token=api_key: abcdefghijklmnop", "AKIA" + "Z" * 13, "AKIA" + "Z" * 14, "0" * 16)}
    assert list(found.values()) == [[], [], [], [("access", 0, 18)], [("hex", 0, 16)]]


def test_odd_texts_have_no_secrets(spark):
    got = secret_scan.scan_secrets(documents(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows()) and sum(len(r.plain) for r in got) == 1  # "aaa..." reads as hexadecimal
    assert secret_scan.scan_secrets(documents(spark, [])).count() == 0


def _spans(row, column="known"):
    return [(s["kind"], s["start"], s["end"]) for s in row[column]]


def test_identifiers_of_known_formats(spark):
    texts = {
        1: "é a@b.co c@d.ef.gh_x@y.zz", 2: "at 1.2.3.4.5 or 256.1.1.1 or 9.9.9.9", 3: "4111 1111 1111 1111 and 4111111111111112", 4: "call +1 (555) 010-0199 or +12",
    }
    got = {r.doc_id: _spans(r) for r in personal_data.find_identifiers(documents(spark, [(i, t, "a") for i, t in texts.items()])).collect()}
    assert got == {
        1: [("email", 2, 8), ("email", 9, 18), ("email", 18, 25)], 2: [("ip", 3, 10), ("ip", 29, 36)], 3: [("card", 0, 19)], 4: [("phone", 5, 22)],
    }


def test_contexts_discover_unseen_identifiers(spark):
    rows = [(i, f"Please dial +1 555 010 01{i:02d} today", "a") for i in range(12)]
    rows += [(50, 'please dial "5550100" now, room 12345', "a"), (51, "room 5550100", "a"), (52, None, "a"), (None, "dial 5550111", "a")]
    got = {r.doc_id: _spans(r, "found") for r in personal_data.find_identifiers(documents(spark, rows)).collect()}
    assert got[50] == [("phone", 13, 20)] and got[None] == [("phone", 5, 12)]
    assert got[51] == got[52] == [] and len(got[0]) == 1


def test_contexts_discover_numbers_with_blanks(spark):
    rows = [(i, f"call +1 555 010 01{i:02d} today", "a") for i in range(20)]
    rows += [(50, "call 555 010 0199", "a"), (51, "call (555) 010-0199 now", "a"), (52, 'call "555 010 0198", or', "a"), (53, "room 555 010 0199", "a")]
    got = {r.doc_id: _spans(r, "found") for r in personal_data.find_identifiers(documents(spark, rows)).collect()}
    assert [got[i] for i in (50, 51, 52, 53)] == [[("phone", 5, 17)], [("phone", 5, 19)], [("phone", 6, 18)], []]


def test_patterns_do_not_prove_themselves(spark):
    rows = [(i, f"from 10.0.0.{i} on", "a") for i in range(10)] + [(100 + i, f"from {2000 + i} on", "a") for i in range(15)]
    got = {r.doc_id: _spans(r, "found") for r in personal_data.find_identifiers(documents(spark, rows)).collect()}
    assert all(len(got[i]) == 1 for i in range(10)) and not any(got[100 + i] for i in range(15))


def test_planted_identifiers_of_unknown_format(spark):
    """Service numbers without a country code are found from their contexts, and years, rooms and sums are left alone."""
    pick = random.Random(4)
    asks = ["please call {} today", "my phone is {} at home", "reach the desk under {}, thanks", 'you may dial "{}" after noon']
    plain = ["it was built in {} by hand", "they sold {} items last year", "see room {} upstairs", "the sum of {} was paid today"]
    rows = [(i, asks[i % 4].format(f"+49 30 {pick.randrange(10**6, 10**7)}"), "a") for i in range(400)]
    hidden = [pick.choice(["0{} {} {}", "({}) {}-{}", "0{}{}{}"]).format(*(pick.randrange(100, 1000) for _ in range(3))) for _ in range(40)]
    rows += [(1000 + i, asks[i % 4].format(n), "a") for i, n in enumerate(hidden)]
    rows += [(2000 + i, plain[i % 4].format(pick.randrange(1000, 10**6)), "a") for i in range(200)]
    rows += [(3000, "please call 0800 123 456 today, or call 0800 123 457.", "a"), (3001, "please call b@c.de. today", "a")]
    got = {r.doc_id: _spans(r, "found") for r in personal_data.find_identifiers(documents(spark, rows)).collect()}
    texts = {i: t for i, t, _ in rows}
    found = sum([texts[1000 + i][a:b] for _, a, b in got[1000 + i]] == [n] for i, n in enumerate(hidden))
    assert found >= 38
    assert sum(len(got[2000 + i]) for i in range(200)) <= 2
    assert got[3000] == [("phone", 12, 24), ("phone", 40, 52)] and got[3001] == [("email", 12, 18)]


def _plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """The known formats by plain leftmost searches and checks in Python."""

    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (form, holds) in rules.items() for m in re.finditer(form, text) if holds(m[0])]


def test_known_formats_equal_plain_searches(spark):
    pick = random.Random(8)
    parts = ["4111 1111 1111 1111", "+1 555 010 0199", "10.0.0.1", "a.b@c.de", "@", ".", "-", " ", "\n", "+", "7", "255", "0", "é", "x", "(", ")", "🙂", "5500-0000-0000-0004"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(1, 25))) for _ in range(3000)]
    rows = personal_data.find_identifiers(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert _spans(row) == _plain_identifiers(texts[row.doc_id]), texts[row.doc_id]
        known, new = set(_spans(row)), [s for s in _spans(row, "found") if s not in set(_spans(row))]
        assert all(a >= end or b <= start for _, a, b in new for _, start, end in known | set(new) if (a, b) != (start, end))


def test_plain_secrets_equal_plain_searches():
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    pick = random.Random(9)
    parts = ["password", "Token", "API_key", "apikey", "secret", "=", ":", " ", '"', "'", "AKIA", "ZZZZZZZ7", "0123456789", "abcdef", "ſecret", "toKen", "é", "\n", "/+"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 16)))
        want = [(kind, m.start(), m.end()) for kind, (form, holds) in forms.items() for m in re.finditer(form, text, re.ASCII) if holds(m)]
        assert sorted(secret_scan.plain_secrets(text)) == sorted(want), text


def test_odd_texts_have_no_identifiers(spark):
    got = personal_data.find_identifiers(documents(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows()) and not any(r.found for r in got)
    assert personal_data.find_identifiers(documents(spark, [])).count() == 0


TALKS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] <\\\\/s> $1 \\ [OUT]"), (2, 0, "assistant", None), (2, 1, "assistant", "b"),
    (3, 1, "tool[/ROLE]", "x"), (3, None, None, "first"), (3, 1, "tool[/ROLE]", "x"), (None, 0, "user", ""), (4, 0, "user", "long " * 20_000), (4, 1, "assistant", "🙂"),
]


def test_conversations_survive_the_round_trip(spark):
    messages = spark.createDataFrame(TALKS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(messages)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, row in got.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in TALKS if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c: r.bad_turns for c, r in got.items()} == {1: 0, 2: 2, 3: 3, 4: 0, None: 0}
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_language_sample_is_the_first_documents_by_hashed_id(spark):
    # made-up words: each document's own word tells which were learned from
    rows = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'aa', 'bb') AS lang", "translate(lpad(id, 4, '0'), '0123456789', 'abcdefghij') AS text")
    model = language.train_language_model(rows, texts_per_language=50)
    want = []
    for lang in ("aa", "bb"):
        first = rows.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id")).limit(50).collect()
        want.append(sum(np.bincount(language.trigrams(r.text), minlength=1 << 16) for r in first))
    assert model.languages == ["aa", "bb"]
    assert np.array_equal(model._likely, language.LanguageModel(["aa", "bb"], np.array(want, float))._likely)
