"""Find personal data by weak supervision.

Four kinds follow fixed patterns: e-mail addresses, IP addresses, payment cards and phone numbers. Keys and
passwords have no such pattern. Candidates for those are long words with digits and letters, and every value that is
assigned to the name of a credential, whatever it looks like. Several labelers that are each often wrong vote on them:
patterns of known keys, a gazetteer of names for credentials, the word's context and its mixture of characters.
Expectation maximisation over all votes in the corpus finds how far each labeler can be trusted. Its posteriors then
train a span classifier, which decides on features of the candidates too.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that follows a digit was tried with that digit before.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")

#: Words that name a credential, in lower case.
CREDENTIAL_NAMES = ("api_key", "apikey", "auth", "credential", "key", "passphrase", "passwd", "password", "pwd", "secret", "token")
#: Beginnings of keys as their issuers write them.
KEY_SHAPES = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|sk-[A-Za-z0-9]{20,}")
# The name before an assignment. Some names have other meanings too, and many words end with "key" or "auth".
NAMED = re.compile(r"""(?:(?P<clear>(?i:credential|passphrase|passwd|password|pwd|secret|api[_ -]?key))|(?i:token|(?<![^\W\d_])(?:key|auth))|(?<=[a-z])(?:Key|Auth))[sS]?[0-9]*["'`\\\])*]*\s*\Z""")
# A value on a later line than its name must not be the next assignment.
SIGN = re.compile(r"""[=:]++>?(?:\*\*(?=\s))?(?:[^\S\n]*+(?=\S)|\s*+(?!["']?[\w.-]++["']?[^\S\n]*+[=:]))""")
# A value in quotes may hold spaces. Others end there or at the next parameter of a URL, without marks that close a clause.
QUOTED = re.compile(r"""(["'`])(?P<value>(?:\\.|(?!\1)[^\\\n])++)\1""")
UNQUOTED = re.compile(r"""[\\"'`]*+(?P<value>(?:(?!&[\w.-]{1,64}=)\S)*+)""")
CLOSING = "\\\"'`.,;:)]}>"
# Plain words or a short number.
PROSE = re.compile(r"\W*+(?:[^\W\d_][^\W\d_A-Z]*+(?:[ ,'’-]{1,2}[^\W\d_][^\W\d_A-Z]*+)*+|[A-Z]++|[0-9]{1,3})?\W*+")
# Runs that hold a digit and a letter, 12 characters or more.
LONG_WORD = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+")
ASSIGNMENT = re.compile(r"""[=:]\s?["']?\Z""")
LABELERS = ("shape", "gazetteer", "context", "characters")
#: How often each labeler may vote for other words at most. Hardly anything but a key looks like an issuer's keys.
MOST_ALARMS = (1e-4, 1, 1, 1)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Spans of addresses. It looks around each ``@`` only, so long texts and words without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, m.end()))
            free = m.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in code points, leftmost first and without overlap within a kind."""
    digits = re.search("[0-9]", text) is not None
    out: dict[str, list[tuple[int, int]]] = {"email": find_emails(text)}
    out["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))] if digits else []
    out["card"] = [m.span() for m in CARD.finditer(text) if 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)] if digits else []
    out["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15] if digits and "+" in text else []
    return out


def assigned_values(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of every value that a credential's name is set to, and whether it is more than a remark like "Key: yes".

    It looks around each ``=`` and ``:`` only.
    """
    found, sign = [], SIGN.search(text)
    while sign:
        free = sign.end()
        name = NAMED.search(text, max(0, sign.start() - 64), sign.start())
        if name:
            value = QUOTED.match(text, free) or UNQUOTED.match(text, free)
            word, start, free = value["value"], value.start("value"), value.end()
            if value.re is UNQUOTED:
                word = word.rstrip(CLOSING)
            if word:
                found.append((start, start + len(word), name["clear"] is not None or "=" in sign[0] or PROSE.fullmatch(word) is None))
        sign = SIGN.search(text, free)
    return found


def candidates(text: str) -> Iterator[tuple[int, int, int, tuple[float, ...]]]:
    """Start, end, votes (a bit for each labeler) and features of everything that may be a key or password."""
    def judge(start: int, end: int, assigned: bool | None = None) -> tuple[int, int, int, tuple[float, ...]]:
        word, before = text[start:end], text[max(0, start - 24):start]
        counts = Counter(word)
        entropy = -sum(n / len(word) * math.log2(n / len(word)) for n in counts.values())
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:])) / len(word)
        mixed = entropy >= 3 and changes >= 0.2
        if assigned is None:
            votes = (KEY_SHAPES.fullmatch(word) is not None, any(n in re.findall(r"[a-z_]+", before.lower()) for n in CREDENTIAL_NAMES), ASSIGNMENT.search(before) is not None, mixed)
        else:
            # A short value can't have much entropy.
            votes = (KEY_SHAPES.search(word) is not None, assigned, assigned, mixed or PROSE.fullmatch(word) is None)
        return start, end, sum(v << i for i, v in enumerate(votes)), (1.0, min(len(word), 64) / 32, entropy / 4, changes * 2, float("/" in word or "-" in word))

    free = 0
    for start, end, assigned in assigned_values(text):
        yield from (judge(*m.span()) for m in LONG_WORD.finditer(text, free, start))
        yield judge(start, end, assigned)
        free = end
    yield from (judge(*m.span()) for m in LONG_WORD.finditer(text, free))


def fit_reliabilities(counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior that a candidate is personal data, for each pattern of votes, from how often each pattern occurs.

    ``counts`` has 2**labelers entries. A labeler's hit and false-alarm rates are free; the start says that
    labelers are right more often than not.
    """
    n = int(math.log2(len(counts)))
    votes = (np.arange(len(counts))[:, None] >> np.arange(n)) & 1
    posterior = votes.mean(1)
    for _ in range(rounds):
        yes, no = counts * posterior, counts * (1 - posterior)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        hit, alarm = (yes @ votes + 1.5) / (yes.sum() + 2), np.minimum((no @ votes + 0.5) / (no.sum() + 2), MOST_ALARMS)
        odds = np.log(prior / (1 - prior)) + votes @ np.log(hit / alarm) + (1 - votes) @ np.log(np.clip(1 - hit, 1e-6, 1) / np.clip(1 - alarm, 1e-6, 1))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Iterator[str]]]:
    for batch in batches:
        yield batch, (t.as_py() or "" for t in batch.column(column))


def fit_span_classifier(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weights of the classifier: one for each vote, then one for each feature.

    All candidates of the corpus count. Each task returns sums for each pattern of votes, so what reaches the
    driver has a fixed size. Every pattern counts as seen once more than it was, so that a corpus in which all labelers
    agree still yields a classifier for words that none votes for. As many ordinary words as there are candidates stand
    for what is no credential, or else, where all candidates are credentials, one sort of them would take that place.
    The classifier is a linear fit of the posteriors' odds to votes and mean features, where a pattern weighs as the
    logarithm of its count.
    """
    patterns, width = 1 << len(LABELERS), 5

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((patterns, width))
        for _, texts in _texts(batches, 0):
            for t in texts:
                for _, _, votes, features in candidates(t):
                    total[votes] += features
        yield pa.RecordBatch.from_arrays([pa.array(range(patterns), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["votes", "sums"])

    seen = (docs.select(text).mapInArrow(sums, "votes int, sums array<double>").groupBy("votes")
            .agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).orderBy("votes").collect())
    total = np.zeros((patterns, width))
    for r in seen:
        total[r.votes] = r[1:]
    usual = total.sum(0) / max(total[:, 0].sum(), 1)
    usual[0] = 1
    total += usual
    total[0] += total[:, 0].sum() * usual
    counts = total[:, 0]
    posterior = np.clip(fit_reliabilities(counts), 1e-3, 1 - 1e-3)
    votes = (np.arange(patterns)[:, None] >> np.arange(len(LABELERS))) & 1
    x = np.hstack([votes, total / counts[:, None]])
    w = 1 + np.log(counts)
    return np.linalg.solve(x.T @ (x * w[:, None]) + np.diag([0.1] * (len(LABELERS) + 1) + [10] * (width - 1)), x.T @ (w * np.log(posterior / (1 - posterior))))


def outside(found: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``found`` that lie in none of ``spans``, which may overlap and come in any order."""
    spans = sorted(spans)
    starts, reach = [a for a, _ in spans], [0, *accumulate((b for _, b in spans), max)]
    # Of the spans that start early enough, the one that ends last decides.
    return [(a, b) for a, b in found if reach[bisect_right(starts, a)] < b]


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``doc_id``, a count for each fixed kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by kind and start: the fixed kinds, then
    ``secret``, which the classifier finds among candidates that lie in no other span. ``base_sha256`` is the digest of the list without secrets.
    Null and empty texts have none, and repeated rows come back repeatedly.
    """
    weights = fit_span_classifier(docs, text)
    bits = np.arange(len(LABELERS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches, 1):
            rows = []
            for t in texts:
                by_kind = base_spans(t)
                base = [(k, a, b) for k in KINDS for a, b in by_kind[k]]
                secrets = [(a, b) for a, b, votes, features in candidates(t) if weights @ np.concatenate([(votes >> bits) & 1, features]) > 0]
                more = [("secret", a, b) for a, b in outside(secrets, [(a, b) for _, a, b in base])]
                rows.append((*(len(by_kind[k]) for k in KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(base + more)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, f"doc_id {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string")


def find_personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
