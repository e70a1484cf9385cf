"""Secrets in text: three fixed rules, and a character network that judges every other candidate.

The network is a small convolution over the characters of a candidate and its surroundings, written
in numpy. It passes once over a text, whatever the number of candidates. It learns from what the rules
find in a bounded sample of documents and from invented credentials and look-alikes, also set into
places of those documents. What no rule finds there has no label and is not learned from. The
threshold keeps a stated share of held-out secrets that the rules do not match.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.text import arrow_bytes

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_VALUE, LEAST_ACCESS = 6, 20
KINDS = [*RULES, "learned"]

#: What the network looks at: runs of key characters, from the length that the rules ask of a value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_VALUE)
#: Characters seen before, in and after a candidate. Longer ones are seen in parts, `STEP` apart.
LEFT, BODY, RIGHT = 24, 40, 16
STEP = 8
WIDTH, FILTERS = 5, 16

#: Bounds of the training sample: documents searched, findings used, and places taken from a document.
SAMPLE_DOCS, SAMPLE_FINDINGS, PLACES = 20_000, 4_000, 4

#: Parts of candidates judged at a time, which bounds memory for long texts.
PARTS_AT_ONCE = 2_000

FINDINGS = "array<struct<kind: string, start: long, end: long, probability: double>>"


def rule_spans(text: str, raw: bytes) -> list[tuple[str, int, int]]:
    """Findings of the fixed rules: leftmost, not overlapping within a kind."""
    found = []
    lower = raw.lower()
    if any(k in lower for k in KEYWORDS):
        found += [("assign", *m.span()) for m in RULES["assign"].finditer(text) if len(m[1]) >= LEAST_VALUE]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in RULES["access"].finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [("hex", *m.span()) for m in RULES["hex"].finditer(text)]
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Key-like runs, save those that findings of the rules cover from end to end."""
    spans = sorted((start, end) for _, start, end in taken)

    def covered(at: int, end: int) -> bool:
        for a, b in spans:
            if a <= at < b:
                at = b
        return at >= end

    return [x for x in (m.span() for m in CANDIDATE.finditer(text)) if not (spans and covered(*x))]


def window(text: str, start: int, end: int) -> bytes:
    """The characters that the network sees, one byte each: context, at most `BODY` of the candidate, context."""
    end = min(end, start + BODY)
    shown = text[max(0, start - LEFT):start].rjust(LEFT, "\0") + text[start:end] + text[end:end + RIGHT].ljust(RIGHT, "\0")
    return shown.encode("ascii", "replace")


class Network(NamedTuple):
    """Convolution over characters, pooled over each part of the window, then a logistic unit."""

    kernel: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    threshold: float

    def logits(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For candidates of at most `BODY` characters, with their whole context in `codes`."""
        active = _activations(np.append(codes, np.uint8(0)), self.kernel, self.bias)
        bounds = [starts - LEFT, starts, ends, ends + RIGHT - WIDTH + 1]
        most = [np.maximum.reduceat(active, np.stack([a, b], axis=1).ravel())[::2] for a, b in zip(bounds, bounds[1:], strict=False)]
        mean = np.add.reduceat(active, np.stack([starts, ends], axis=1).ravel())[::2] / (ends - starts)[:, None]
        return np.concatenate([*most, mean], axis=1) @ self.weights[:-1] + self.weights[-1]

    def chances(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits * self.scale[0] + self.scale[1], -40, 40)))

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        if not windows:
            return np.zeros(0)
        ends = np.cumsum([len(w) for w in windows])
        starts = np.append(0, ends[:-1])
        return self.chances(self.logits(_codes(b"".join(windows)), starts + LEFT, ends - RIGHT))

    def judge(self, text: str, spans: list[tuple[int, int]]) -> np.ndarray:
        """The highest probability of any part of each span of the text."""
        if not spans:
            return np.zeros(0)
        first, last = np.array(spans).T
        parts = 1 + -(-np.maximum(last - first - BODY, 0) // STEP)
        heads = np.cumsum(parts) - parts
        nth = np.arange(int(parts.sum())) - np.repeat(heads, parts)
        starts = np.minimum(np.repeat(first, parts) + nth * STEP, np.repeat(np.maximum(first, last - BODY), parts))
        ends = np.minimum(starts + BODY, np.repeat(last, parts))
        chances = np.zeros(len(starts))
        for i in range(0, len(starts), PARTS_AT_ONCE):
            a, b = starts[i:i + PARTS_AT_ONCE], ends[i:i + PARTS_AT_ONCE]
            low, high = int(a.min()), int(b.max())
            shown = text[max(0, low - LEFT):low].rjust(LEFT, "\0") + text[low:high] + text[high:high + RIGHT].ljust(RIGHT, "\0")
            chances[i:i + PARTS_AT_ONCE] = self.chances(self.logits(_codes(shown.encode("ascii", "replace")), a - low + LEFT, b - low + LEFT))
        return np.maximum.reduceat(chances, heads)


def _codes(shown: bytes) -> np.ndarray:
    return np.frombuffer(shown, np.uint8) & 127


def _activations(codes: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """By place and filter; the last axis of `codes` runs over the text."""
    n = codes.shape[-1] - WIDTH + 1
    total = np.take(kernel[0] + bias, codes[..., :n], axis=0)
    for k in range(1, WIDTH):
        total += np.take(kernel[k], codes[..., k:k + n], axis=0)
    return np.maximum(total, 0, out=total)


def invented_findings(n: int, seed: int = 7, places: list[tuple[str, str]] | None = None) -> list[tuple[bytes, int]]:
    """Made-up credentials (label 1) and harmless look-alikes (label 0), in turn.

    Each stands in a made-up context or between the two texts of one of `places`.
    """
    rng = np.random.default_rng(seed)
    letters, mixed = string.ascii_lowercase, string.ascii_letters + string.digits

    def draw(chars: str, size: int) -> str:
        return "".join(rng.choice(list(chars), size))

    def word(least: int = 2, most: int = 9) -> str:
        """Letters that can be spoken, as in words of most languages."""
        return "".join(draw("bcdfghklmnprstvw", 1) + draw("aeiou", 1) + (draw("lnrst", 1) if rng.random() < 0.4 else "") for _ in range(9))[:int(rng.integers(least, most))]

    def words(count: int, between: str = " ") -> str:
        return between.join(word() if rng.random() < 0.7 else draw(letters, int(rng.integers(2, 9))) for _ in range(count))

    secrets = [
        lambda: draw("0123456789abcdef", int(rng.choice([32, 40, 64]))), lambda: "AKIA" + draw(string.ascii_uppercase + string.digits, 16),
        lambda: draw(mixed + "+/", 40), lambda: draw(mixed, 24), lambda: "key_" + draw(mixed, 32), lambda: draw(mixed + "-_", 43) + "=",
        lambda: draw(mixed, int(rng.integers(12, 20))), lambda: draw(string.ascii_letters, int(rng.integers(20, 40))),
    ]
    harmless = [
        lambda: draw(string.digits, 16), lambda: f"{draw(letters, 6)}{rng.integers(10)}.example.com", lambda: f"{draw(letters, 9)}-{draw(letters, 7)}-{rng.integers(99)}",
        lambda: f"20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}T10.00.00", lambda: f"img/{draw(letters, 8)}/{draw(letters, 5)}_{rng.integers(999)}.png",
        lambda: f"{draw(letters, 11)}{rng.integers(10)}{draw(letters, 6)}", lambda: f"+{draw(string.digits, 3)}-{draw(string.digits, 4)}-{draw(string.digits, 7)}",
        lambda: word(6, 18), lambda: word(6, 14).capitalize() + rng.choice(["", "."]), lambda: word(6, 12).upper(), lambda: (word(3, 8) + draw(letters, 4)).upper(), lambda: words(4, rng.choice(["/", "-", "_", "."])),
        lambda: "/".join(["", *words(8).split()]), lambda: word(6, 12) + ".",
    ]
    out = []
    for k in range(n):
        kinds = secrets if k % 2 else harmless
        made = kinds[int(rng.integers(len(kinds)))]()
        if places and rng.random() < 0.7:
            before, after = places[int(rng.integers(len(places)))]
        else:
            before, after = words(4) + rng.choice([" ", ": ", " = ", '="', "@", "/"]), rng.choice([" ", '" ', ". ", "\n"]) + words(3)
        start = len(before)
        if rng.random() < 0.25:
            # A part from within a long run: what leads up to the value is path or parameters.
            lead = "/" + words(6, rng.choice(["/", "-", "_", "."])) + rng.choice(["/", "=", "-"])
            before += lead
            start = len(before) - int(rng.integers(0, max(1, BODY - min(len(made), BODY) + 1)))
            start = max(start, len(before) - len(lead))
        out.append((window(before + made + after, start, len(before) + len(made)), k % 2))
    return out


def matched(seen: bytes) -> bool:
    """Whether a fixed rule finds something in the candidate of a window."""
    text = seen.decode()
    return any(a < len(text) - RIGHT and b > LEFT for _, a, b in rule_spans(text, seen))


def train(findings: list[tuple[bytes, int]], recall: float = 0.98, epochs: int = 12, seed: int = 11) -> Network:
    """Fit on two thirds of the findings; calibrate on the rest and choose the threshold on its secrets that no rule matches."""
    rng = np.random.default_rng(seed)
    findings = [findings[i] for i in rng.permutation(len(findings))]
    codes = np.stack([_codes(w.ljust(LEFT + BODY + RIGHT, b"\0")) for w, _ in findings])
    sizes, labels = np.array([len(w) - LEFT - RIGHT for w, _ in findings]), np.array([y for _, y in findings], np.float32)
    cut = len(findings) * 2 // 3
    kernel, bias = rng.normal(0, 0.1, (WIDTH, 128, FILTERS)), np.zeros(FILTERS)
    params = [p.astype(np.float32) for p in (kernel, bias, np.append(rng.normal(0, 0.1, 4 * FILTERS), 0.0))]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    places, columns = np.arange(codes.shape[1] - WIDTH + 1), np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(cut)
        for i in range(0, cut, 128):
            chosen = order[i:i + 128]
            x, y, size = codes[chosen], labels[chosen], sizes[chosen][:, None].astype(np.float32)
            active = _activations(x, params[0], params[1])
            inside = (places >= LEFT) & (places < LEFT + size)
            parts = [np.broadcast_to(places < LEFT, inside.shape), inside, (places >= LEFT + size) & (places <= LEFT + size + RIGHT - WIDTH)]
            tops = [np.where(part[:, :, None], active, -1).argmax(axis=1) for part in parts]
            most = [np.take_along_axis(active, t[:, None], axis=1)[:, 0] for t in tops]
            pooled = np.concatenate([*most, (active * inside[:, :, None]).sum(axis=1) / size], axis=1)
            error = (1 / (1 + np.exp(-(pooled @ params[2][:-1] + params[2][-1]))) - y) / np.float32(len(y))
            back = error[:, None] * params[2][:-1]
            to_active = inside[:, :, None] * (back[:, 3 * FILTERS:] / size)[:, None]
            rows = np.arange(len(y))[:, None]
            for p, top in enumerate(tops):
                to_active[rows, top, columns] += back[:, p * FILTERS:(p + 1) * FILTERS]
            to_active *= active > 0
            is_char, flat = np.eye(128, dtype=np.float32)[x], to_active.reshape(-1, FILTERS)
            by_char = np.stack([is_char[:, k:k + active.shape[1]].reshape(-1, 128).T @ flat for k in range(WIDTH)])
            slopes = [by_char, to_active.sum((0, 1)), np.append(pooled.T @ error, error.sum())]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net = Network(*params, np.array([1.0, 0.0]), 0.5)
    rest, truth = [w for w, _ in findings[cut:]], labels[cut:]
    ends = np.cumsum([len(w) for w in rest])
    held = net.logits(_codes(b"".join(rest)), np.append(0, ends[:-1]) + LEFT, ends - RIGHT)
    scale = np.array([1.0, 0.0])
    for _ in range(500):
        miss = 1 / (1 + np.exp(-np.clip(held * scale[0] + scale[1], -40, 40))) - truth
        scale = scale - 0.1 * np.array([(miss * held).mean(), miss.mean()])
    net = net._replace(scale=scale)
    unmatched = np.array([y == 1 and not matched(w) for w, y in findings[cut:]])
    sure = np.sort(net.chances(held[unmatched]))
    return net._replace(threshold=float(min(0.9, sure[int((1 - recall) * len(sure))])))


def find(text: bytes, net: Network | None) -> list[tuple[str, int, int, float]]:
    """All findings in a text, by start and kind; those of the rules stay whatever the network says."""
    shown = text.decode()
    fixed = rule_spans(shown, text)
    others = candidates(shown, fixed) if net else []
    chances = np.append(net.judge(shown, [(a, b) for _, a, b in fixed]), net.judge(shown, others)) if net else np.ones(len(fixed))
    learned = [("learned", a, b, float(p)) for (a, b), p in zip(others, chances[len(fixed):], strict=True) if p >= net.threshold]
    found = [(*x, float(p)) for x, p in zip(fixed, chances, strict=False)] + learned
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def greatest_sampled_hash(documents: int, wanted: int = SAMPLE_DOCS) -> int:
    """The 64-bit signed hash up to which documents are sampled, so that about `wanted` of them are."""
    return -(1 << 63) + min((1 << 64) - 1, (wanted << 64) // max(1, documents))


def corpus_sample(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[list[bytes], list[tuple[str, str]]]:
    """From a bounded sample of documents, chosen by a hash of their id: windows of the rules' findings, and places.

    A place is the text before and after a candidate that no rule finds; the candidate itself is left
    out, as nobody knows whether it is a secret.
    """
    chosen = docs.where(F.xxhash64(id_column) <= F.lit(greatest_sampled_hash(docs.count())))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, found = [], []
            for texts in arrow_bytes(batch.column(0)):
                for raw in texts:
                    text = raw.decode()
                    fixed = rule_spans(text, raw)
                    free = candidates(text, fixed)
                    seen += [window(text, a, b) for _, a, b in fixed]
                    found += [True] * len(fixed)
                    for a, b in free[::max(1, len(free) // PLACES)]:
                        seen.append(window(text[:a][-LEFT:] + text[b:b + RIGHT], min(a, LEFT), min(a, LEFT)))
                        found.append(False)
            yield pa.record_batch([pa.array(seen, pa.binary()), pa.array(found, pa.bool_())], ["seen", "found"])

    rows = chosen.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(label, "seen binary, found boolean").distinct()
    secrets, places = ([bytes(r.seen) for r in rows.where(kind).orderBy(F.xxhash64("seen")).limit(SAMPLE_FINDINGS).collect()] for kind in ("found", "not found"))
    return secrets, [(x[:LEFT].decode(), x[LEFT:].decode()) for x in places]


def train_on(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Network:
    """The network for a corpus: what the rules find in it, and invented findings, most of them set into its texts."""
    secrets, places = corpus_sample(docs, id_column, text_column)
    return train([(w, 1) for w in secrets] + invented_findings(2 * SAMPLE_FINDINGS, places=places))


def secret_spans(text: Column, net: Network | None) -> Column:
    """Array of findings (kind, start, end in code points, probability); null and empty texts have none."""
    def run(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end", "probability"), x, strict=True)) for x in find(t, net)] for chunk in arrow_bytes(texts) for t in chunk]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, FINDINGS)(text.cast("binary"))


def redacted(text: Column, net: Network | None, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by a mark; overlapping findings become one. Null stays null."""
    def clean(raw: bytes) -> str:
        out, at, shown = [], 0, raw.decode()
        for _, start, end, _ in find(raw, net):
            if start >= at:
                out += [shown[at:start], mark]
            at = max(at, end)
        return "".join([*out, shown[at:]])

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t) for chunk in arrow_bytes(texts) for t in chunk], pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.when(text.isNotNull(), F.arrow_udf(run, "string")(text.cast("binary")))
