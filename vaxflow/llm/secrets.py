"""Finding credentials in text.

Three fixed patterns find the common forms.  A small character-level
convolutional network judges every other long token with its surroundings, so
that keys in forms no pattern names are found too.  It is trained on labelled
findings: tokens of the corpus, labelled by whether a fixed pattern covers
them, and made-up examples of further key formats and of harmless identifiers.
Scores are calibrated on held-out findings that no fixed pattern covers, since
the network judges only such tokens in a scan.  Of the thresholds that find the
wanted share of these secrets, one with the fewest false alarms is used.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.tables import read_table
from vaxflow.llm.wordhash import chunks, find_words

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_RUN = re.compile(rb"[0-9a-f]{24}")
KEYWORDS = (b"passw", b"secret", b"token", b"key")
KINDS = ("assign", "access", "hex", "learned")

#: A candidate is a run of key characters this long, with a digit and a letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
#: Corpus findings the network is trained on, at most (about), and the share
#: of held-out secrets the threshold must find.
TRAINING_FINDINGS = 3_000
RECALL = 0.98

#: Characters the network sees before, inside and after a candidate.  A longer
#: candidate is seen through windows that start ``STEP`` characters apart.
BEFORE, INSIDE, AFTER, STEP = 24, 48, 12, 16
#: Windows scored at a time, which bounds the working arrays.
SCORED_WINDOWS = 2_048
_ALPHABET = {c: i + 1 for i, c in enumerate(string.ascii_lowercase + "0" + " =:\"'@/.-_+")}
CLASSES = len(_ALPHABET) + 3
#: Classes by ASCII code; digits count as one class, and capitals are a class
#: of their own inside the candidate.
_AROUND = np.array([_ALPHABET.get("0" if chr(i).isdigit() else chr(i).lower(), 0) for i in range(128)], dtype=np.uint8)
_INSIDE = _AROUND.copy()
_INSIDE[ord("A"):ord("Z") + 1], _INSIDE[0] = CLASSES - 2, CLASSES - 1
_TOKEN_BYTES = np.zeros(256, dtype=np.uint8) + 32
_TOKEN_BYTES[[ord(c) for c in string.ascii_letters + string.digits + "+/_=.-"]] = ord("x")
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, in code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text) if m.end() - m.start() >= 24]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]


def uncovered_candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Candidates in what the ``known`` spans leave of a text.

    The rest of a partly covered one counts if it is long enough, so a key is
    also found when it shares a path with a digest.
    """
    rest, upto = [], 0
    for start, end, _ in sorted(known):
        if end > upto:
            start = max(start, upto)
            rest += [text[upto:start], " " * (end - start)]
            upto = end
    return candidate_spans("".join([*rest, text[upto:]]))


def _classes(text: str, table: np.ndarray) -> np.ndarray:
    return table[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8)]


def encode_finding(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate and the text around it.

    One row per window; together the windows cover the whole candidate.
    """
    inside = _classes(text[start:end].ljust(INSIDE, "\0"), _INSIDE)
    last = len(inside) - INSIDE
    windows = np.lib.stride_tricks.sliding_window_view(inside, INSIDE)[[*range(0, last, STEP), last]]
    before = _classes(text[max(0, start - BEFORE):start].rjust(BEFORE), _AROUND)
    after = _classes(text[end:end + AFTER].ljust(AFTER), _AROUND)
    return np.hstack([np.tile(before, (len(windows), 1)), windows, np.tile(after, (len(windows), 1))])


def made_up_findings(n: int, seed: int = 5, uncovered: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """Labelled examples; every credential and name here is random text.

    Some stand in a long path, as a scan sees a link that holds a key.
    ``uncovered`` leaves out those that a fixed pattern covers.
    """
    rng = random.Random(seed)
    letters, hexes = string.ascii_letters + string.digits, "0123456789abcdef"

    def some(alphabet: str, low: int, high: int | None = None) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high or low)))

    def word() -> str:
        return some(string.ascii_lowercase, 2, 9)

    def path() -> str:
        steps = [rng.choice([word(), word(), f"{word()}-{word()}", str(rng.randint(1, 2030)), f"{word()}{rng.randint(1, 99)}"]) for _ in range(rng.randint(1, 14))]
        return "/".join([f"//{word()}.example.com", *steps, ""])

    secrets = [lambda: "ghp_" + some(letters, 36), lambda: "xoxb-" + some(string.digits, 11) + "-" + some(letters, 24),
               lambda: "sk_live_" + some(letters, 24), lambda: "eyJ" + some(letters, 30) + "." + some(letters + "-_", 40),
               lambda: some(letters + "+/", 40) + "=", lambda: "AIza" + some(letters + "-_", 35), lambda: some(letters, 20, 44),
               lambda: some(hexes, 20, 44), lambda: "AKIA" + some(string.ascii_uppercase + string.digits, 16)]
    leads = ["key: ", "Authorization: Bearer ", "pwd = '", "auth=", "credentials ", "private key ", "", ""]
    harmless = [lambda: f"{word()}.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com",
                lambda: f"www.{word()}.example.org/{word()}/{rng.randint(1, 99999)}.html",
                lambda: f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
                lambda: f"{word()}-{word()}-{word()}-{rng.randint(1, 99)}", lambda: f"{word()}_{word()}_{word()}.v{rng.randint(1, 20)}",
                lambda: "-".join(some(hexes, k) for k in (8, 4, 4, 4, 12)), lambda: f"{word()}/{word()}/{word()}{rng.randint(1, 9)}.{word()}",
                lambda: word() + word() + word() + str(rng.randint(1, 2030)), lambda: f"{word().title()}{word().title()}{word().title()}{rng.randint(1, 9)}"]
    rows, labels = [], []
    while len(rows) < n:
        secret = len(rows) % 2 == 0
        lead = " ".join(word() for _ in range(5)) + " " + (rng.choice(leads) if secret else "")
        token = rng.choice(secrets if secret else harmless)()
        if rng.random() < 0.25:
            token = path() + token + rng.choice(["", "", f"/{word()}", f"/{word()}/{word()}.html"])
        text = lead + token + rng.choice(["", ".", "'", ",", ")"]) + rng.choice([" ", "\n"]) + " ".join(word() for _ in range(3))
        found = [(a, b) for a, b in candidate_spans(text) if a < len(lead) + len(token) and len(lead) < b]
        if found and not (uncovered and any(s < found[0][1] and found[0][0] < e for s, e, _ in pattern_spans(text))):
            rows.append(encode_finding(text, *found[0]))
            labels.append(secret)
    return rows, np.array(labels, dtype=float)


class CharacterNetwork:
    """Convolution over character classes, maxima before, inside and after, logistic output.

    Takes findings as their windows, and the number of windows of each.  The
    window with the highest score speaks for a finding.
    """

    def __init__(self, filters: int = 24, width: int = 5, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.width, self.filters = width, filters
        self.kernel = rng.normal(0, 0.2, (width, CLASSES, filters))
        self.bias, self.out, self.shift = np.zeros(filters), rng.normal(0, 0.2, 3 * filters), np.zeros(1)
        self.scale, self.offset, self.threshold = 1.0, 0.0, 0.5

    def _maxima(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = x.shape[1] - self.width + 1
        maps = sum(self.kernel[j][x[:, j:j + steps]] for j in range(self.width)) + self.bias
        cuts = [0, BEFORE - self.width + 1, BEFORE + INSIDE, steps]
        at = np.stack([a + maps[:, a:b].argmax(axis=1) for a, b in zip(cuts[:-1], cuts[1:])], axis=1)
        return np.take_along_axis(maps, at, axis=1), at

    def _best_windows(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The window that speaks for each finding, and its score."""
        if not len(x):
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        parts = [self._maxima(x[i:i + SCORED_WINDOWS])[0] for i in range(0, len(x), SCORED_WINDOWS)]
        scores = np.concatenate([np.maximum(top, 0).reshape(len(top), -1) @ self.out + self.shift for top in parts])
        best = np.lexsort((-scores, np.repeat(np.arange(len(counts)), counts)))[np.cumsum(counts) - counts]
        return best, scores[best]

    def logits(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._best_windows(x, counts)[1]

    def probability(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(x, counts) + self.offset, -40, 40)))

    def train(self, windows: np.ndarray, counts: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        weights = [self.kernel, self.bias, self.out, self.shift]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        rng = np.random.default_rng(1)
        for _ in range(epochs):
            x = windows[self._best_windows(windows, counts)[0]]
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                top, at = self._maxima(x[rows])
                active = np.maximum(top, 0).reshape(len(rows), -1)
                error = (1 / (1 + np.exp(-np.clip(active @ self.out + self.shift, -40, 40))) - y[rows]) / len(rows)
                back = (error[:, None] * self.out).reshape(top.shape) * (top > 0)
                kernel = np.zeros_like(self.kernel)
                for j in range(self.width):
                    seen = np.take_along_axis(x[rows][:, :, None], at + j, axis=1)
                    np.add.at(kernel[j], (seen, np.arange(self.filters)), back)
                step += 1
                for w, g, m, s in zip(weights, [kernel, back.sum(axis=(0, 1)), active.T @ error, error.sum(keepdims=True)], means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, recall: float) -> None:
        """Fit scores to held-out labels and set the threshold."""
        z = self.logits(x, counts)
        for _ in range(25):
            p = self.probability(x, counts)
            w = p * (1 - p) + 1e-6
            design = np.stack([z, np.ones_like(z)], axis=1)
            move = np.linalg.solve((design * w[:, None]).T @ design + 1e-3 * np.eye(2), design.T @ (y - p) - 1e-3 * np.array([self.scale - 1, self.offset]))
            self.scale, self.offset = self.scale + np.clip(move[0], -1, 1), self.offset + np.clip(move[1], -1, 1)
        p = self.probability(x, counts)
        secret, harmless = np.sort(p[y == 1]), p[y == 0]
        strictest = secret[int((1 - recall) * len(secret))] if len(secret) else 1.0
        # No lower than needed to keep out what the strictest one keeps out.
        self.threshold = (strictest + harmless[harmless < strictest].max(initial=0.0)) / 2


def _long_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Documents that have a candidate at all."""
    words = find_words(_TOKEN_BYTES[data], offsets)
    digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
    long = (words.ends - words.starts >= 16) & (digits[words.ends] > digits[words.starts])
    return np.diff(np.concatenate([[0], np.cumsum(long)])[words.first]) > 0


def corpus_findings(docs: DataFrame, findings: int) -> np.ndarray:
    """Candidates the patterns cover, from a bounded sample of documents.

    Tokens that no pattern covers have no sure label and are left out.  Of a
    long one, only the window where the pattern starts has a sure label.
    """
    def labelled(text: str) -> Iterator[np.ndarray]:
        known = pattern_spans(text)
        for a, b in candidate_spans(text):
            start = min((s for s, e, _ in known if s < b and a < e), default=None)
            if start is not None:
                windows = encode_finding(text, a, b)
                yield windows[min(max(start - a, 0) // STEP, len(windows) - 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches, "text"):
            codes = []
            for i in np.flatnonzero(_long_tokens(data, offsets)).tolist():
                text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                codes += labelled(text)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.list_(pa.int64()))], names=["codes"])

    total = max(docs.count(), 1)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, 5 * findings / total) * (1 << 20)))
    found = sample.select("text").mapInArrow(run, "codes array<long>").limit(findings).toArrow()
    return np.array(found.column(0).to_pylist(), dtype=np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)


def _stacked(findings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the findings, and the number of windows of each."""
    return np.concatenate(findings), np.array([len(windows) for windows in findings])


def train_network(docs: DataFrame, findings: int = TRAINING_FINDINGS, recall: float = RECALL) -> CharacterNetwork:
    seen, (made, labels) = corpus_findings(docs, findings), made_up_findings(findings)
    network = CharacterNetwork()
    network.train(*_stacked([*seen[:, None], *made]), np.concatenate([np.ones(len(seen)), labels]))
    held_out, labels = made_up_findings(findings, seed=6, uncovered=True)
    network.calibrate(*_stacked(held_out), labels, recall)
    return network


class SecretScanner:
    """The fixed patterns and a trained network, applied to a chunk of texts."""

    def __init__(self, network: CharacterNetwork):
        self.network = network

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, str]]]:
        """Per text, (start, end, kind) in code points, by start and kind."""
        spans: list[list] = [[] for _ in range(len(offsets) - 1)]
        codes, places = [], []
        flat, suspect = data.tobytes(), _long_tokens(data, offsets)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            raw = flat[a:b]
            low = raw.lower()
            if not (suspect[i] or any(word in low for word in KEYWORDS) or b"AKIA" in raw or HEX_RUN.search(raw)):
                continue
            text = raw.decode("utf-8", "replace")
            spans[i] = pattern_spans(text)
            for s, e in uncovered_candidates(text, spans[i]):
                codes.append(encode_finding(text, s, e))
                places.append((i, s, e))
        if places:
            for (i, s, e), p in zip(places, self.network.probability(*_stacked(codes)).tolist()):
                if p >= self.network.threshold:
                    spans[i].append((s, e, "learned"))
        return [sorted(found, key=lambda x: (x[0], KINDS.index(x[2]))) for found in spans]


def _scanner(docs: DataFrame, findings: int, recall: float):
    return docs.sparkSession.sparkContext.broadcast(SecretScanner(train_network(docs, findings, recall)))


def find_secrets(docs: DataFrame, findings: int = TRAINING_FINDINGS, recall: float = RECALL) -> DataFrame:
    """The credentials in every document.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``end`` (code
    points, end exclusive) and ``kind``, by start and kind; one row per input
    row.  The array is empty for clean, empty and NULL texts.
    """
    scanner = _scanner(docs, findings, recall)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in scanner.value.spans(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<start:long,end:long,kind:string>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", findings: int = TRAINING_FINDINGS, recall: float = RECALL) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``.

    Overlapping spans become one mark.  All rows and columns stay; texts
    without credentials, NULL ones included, are unchanged.
    """
    scanner = _scanner(docs, findings, recall)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            at = rows.schema.get_field_index("text")
            texts = rows.column(at).to_pylist()
            for i, spans in enumerate(scanner.value.spans(data, offsets)):
                out, upto = [], 0
                for start, end, _ in spans:
                    if start >= upto:
                        out += [texts[i][upto:start], mark]
                    upto = max(upto, end)
                if spans:
                    texts[i] = "".join([*out, texts[i][upto:]])
            yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials per document: counts by pattern, and all spans."""
    found = find_secrets(read_table(spark, base, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "learned")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
