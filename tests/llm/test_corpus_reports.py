"""The corpus reports over stored tables, column by column, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import zlib

import pytest

from tests.llm.conftest import prose
from vaxflow.llm import contamination, languages, near_duplicates, quality_model, quality_rules, repeated_passages, secrets, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEMS = {1: prose(901, 12), 2: prose(902, 40), 3: prose(903, 6), 4: None, 5: ""}


def credentials(rng: random.Random) -> str:
    """Made-up strings around the fixed patterns, some of them too short."""
    def run(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    key = rng.choice(["password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "apı_key", "passphrase"])
    return rng.choice([
        f"{key}{rng.choice(['', chr(34)])} {rng.choice(':=')}  '{run('aZ09+/_.=-', rng.randint(4, 9))}'",
        f"é{run('AKIA', 2)}AKIA{run('ABC789', rng.randint(14, 18))}x", run("0123456789abcdef", rng.randint(22, 27)), f"{key}:{key}={run('0a', 25)}"])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = {i: prose(i, rng.randint(40, 160)) for i in range(1, 121)}
    for i in range(10, 120, 10):
        words = made[i].split()
        words[rng.randrange(len(words))] = "edited"
        made[i + 1] = " ".join(words)
        made[i + 2] = f"{made[i + 2]} {made[3]}\n{ITEMS[1 + i % 3]}\t{made[i + 2]}"
        made[i + 3] = f"{made[i + 3]} {credentials(rng)} ü {credentials(rng)}, {credentials(rng)} and {credentials(rng)}"
        made[i + 4] = " ".join(made[i + 4].upper().split()[:8] * 12)
    return made | {200: None, 201: "", 202: " \n ", 203: "one", 204: "one", 205: "ONE two three", 206: "12 34 !", 207: made[7], 208: made[7].upper()}


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("reports"))
    docs = [(i, text, None if i % 13 == 0 else "en" if i % 2 else "fi", "web", -1) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_words int").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 != 4)) for i in texts if i < 150], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    pages = [(i, f"http://p/{i}", html) for i, html in enumerate(["<p>é", None, "", "<p>é", "<b>once", "<p>é", ""])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    return base


def rows_by(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def runs(text: str, alphabet: str):
    at = 0
    for inside, run in itertools.groupby(text, lambda c: c in alphabet):
        n = len(list(run))
        if inside:
            yield at, at + n
        at += n


def plain_spans(text: str) -> list[tuple[int, int, int, str]]:
    letters = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(f"""({letters})["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) > 5]
    for a, b in runs(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
        at = text.find("AKIA", a, b)
        if at >= 0 and b - at >= 20:
            spans.append((at, 1, b, "access"))
    return sorted(spans + [(a, 2, b, "hex") for a, b in runs(text, "0123456789abcdef") if b - a >= 24])


def test_secrets(spark, corpus, texts):
    got, total = rows_by(secrets.document_secrets(spark, corpus)), 0
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_spans(text or "")
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in spans]
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[3] == k for s in spans) for k in ("assign", "access", "hex"))
        assert set(listed) <= set(got[i].spans.split(","))
        total += len(spans)
    assert total > 15


def test_repeated_passages(spark, corpus, texts):
    got, seen = rows_by(repeated_passages.repeated_passages(spark, corpus)), set()
    for i, text in sorted(texts.items()):
        words, gone = WORD.findall(text or ""), set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert tuple(got[i]) == (i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def shingles(text: str | None, k: int) -> set:
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates(spark, corpus, texts):
    sets, group = {i: shingles(text, 4) for i, text in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = rows_by(near_duplicates.near_duplicates(spark, corpus))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert len(set(group.values())) < len(group) - 8


def test_benchmark_items(spark, corpus, texts):
    expected = {}
    for (i, text), (item, wanted) in itertools.product(texts.items(), ITEMS.items()):
        wanted = shingles(wanted, 5)
        found = len(wanted & shingles(text, 5))
        if wanted and found >= 0.8 * len(wanted):
            expected[i, item] = (found, len(wanted), found / len(wanted))
    got = {(r.doc_id, r.item_id): tuple(r)[2:] for r in contamination.benchmark_contamination(spark, corpus).collect()}
    assert got == expected and len(got) > 8


def test_archived_pages(spark, corpus):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{corpus}/pages.parquet").collect()}
    got = rows_by(warc.page_archive(spark, corpus), "page_id")
    for i, payload in payloads.items():
        last = max(j for j, other in payloads.items() if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].asDict() == {"page_id": i, "payload_bytes": len(payload), "payload_digest": digest,
                                   "record_type": "response" if i == last else "revisit", "refers_to": None if i == last else last}


def test_held_out_documents(spark, corpus, texts):
    quality, language = rows_by(quality_model.document_quality(spark, corpus)), rows_by(languages.document_languages(spark, corpus))
    for i, text in texts.items():
        assert quality[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert quality[i].predicted == int(quality[i].score >= 0.3) and 0 <= quality[i].score <= 1
        assert language[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= language[i].score <= 1
        assert language[i].lang_pred in (("en", "fi") if any(c.isalpha() for c in text or "") else ("und",))


def test_rejected_documents(spark, corpus, texts):
    got = rows_by(quality_rules.quality_rules(spark, corpus))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        seen = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + n for j, run in enumerate(seen) if seen.count(run) > 1 for n in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i].base_failed and got[i].kept)
