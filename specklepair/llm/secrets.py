"""Credentials and other secrets in document texts.

Three patterns find credentials by their form: an assignment to a name such as
``password`` or ``api_key``, a cloud access key, and a long hexadecimal string.
Everything else that could be a secret is found by how random it looks. Each long
run of letters, digits and ``+/_-=`` gets the alphabet of the encoding it seems to
use, and a battery of tests compares it with uniform draws from that alphabet:

* chi-squared uniformity of its characters,
* the number of runs above and below the middle of the alphabet,
* serial correlation of neighbouring characters.

A string that fails any test is not random, but a part of it between separators can be, such
as a key in the path of a URL. For those that pass, a second p-value says how likely written
text would look as random. The model of written text knows how often letters occur and how
seldom text changes between lower case, upper case, digits and signs, so keys of narrow
alphabets stand out at their usual lengths too. Since
longer strings can give stronger evidence, false discoveries are controlled within
each band of encoding and length by the Benjamini-Hochberg rule, over all strings of
the corpus.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specklepair.llm.common import documents, saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: A run is greedy, so a least length inside the pattern equals a check afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_LENGTH = 20
#: Signs of the two base64 alphabets; either kind separates strings that hold the other.
SEPARATORS = (re.compile("[+/]"), re.compile("[_-]"))

#: Encodings from the narrowest alphabet to the widest; the first that fits is inferred.
ALPHABETS = {
    "digits": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Letters of written English in percent, a to z.
ENGLISH = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
           6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
#: P-values are counted in steps of a tenth of a power of ten, down to 1e-40.
STEPS = 400

SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
          "base array<struct<start:int,kind:int,stop:int>>, "
          "found array<struct<start:int,stop:int,band:string,step:int>>")


CODES = {name: {c: i for i, c in enumerate(a)} for name, a in ALPHABETS.items()}
#: For each ASCII character its class (lower case, upper case, digit, sign) and the logarithm of its
#: share in written text of that class.
CLASS = np.array([0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 3
                  for c in range(128)])
LOG_SHARE = np.log([ENGLISH[ord(chr(c).lower()) - 97] / sum(ENGLISH) if chr(c).isalpha() else
                    0.1 if chr(c).isdigit() else 0.25 for c in range(128)])
#: How often written text changes class from one character to the next: hardly ever in plain words
#: and numbers, more often in names of several parts. Either is as likely.
CHANGES = (0.001, 0.25)


def infer_encoding(token: str) -> str | None:
    """Name of the narrowest alphabet that holds every character of ``token``."""
    used = set(token)
    return next((name for name, codes in CODES.items() if used <= codes.keys()), None)


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def written_chance(token: str, encoding: str) -> float:
    """P-value of a string as written text.

    The test statistic is how much likelier the string is under uniform draws from its alphabet than
    in written text. Written text exceeds a ratio of t with a chance of 1 / t at most, for
    each of the alphabets that could have been inferred.
    """
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    kinds = CLASS[codes]
    changed = int((kinds[1:] != kinds[:-1]).sum())
    same = len(codes) - 1 - changed
    written = float(LOG_SHARE[codes].sum()) + np.logaddexp(*[
        changed * math.log(c / 3) + same * math.log(1 - c) for c in CHANGES]) - math.log(2)
    ratio = -len(codes) * math.log(len(ALPHABETS[encoding])) - written
    return math.exp(min(0.0, math.log(len(ALPHABETS)) - ratio))


def battery(token: str, encoding: str) -> tuple[float, float]:
    """(p_random, p_written) of a string.

    p_random: smallest p-value of the three tests against uniform draws, times three.
    p_written: see ``written_chance``.
    """
    codes = np.array([CODES[encoding][c] for c in token], dtype=float)
    n, k = len(codes), len(CODES[encoding])
    chi = float(((np.bincount(codes.astype(int), minlength=k) - n / k) ** 2).sum() * k / n)
    df = k - 1
    uniformity = _upper_tail(((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df)))
    high = codes >= k / 2
    ones = int(high.sum())
    if 0 < ones < n:
        mean = 1 + 2 * ones * (n - ones) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = 2 * _upper_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    else:
        runs = 2.0 ** (1 - n)
    centred = codes - codes.mean()
    total = float((centred ** 2).sum())
    serial = 2 * _upper_tail(abs(float((centred[1:] * centred[:-1]).sum()) / total * math.sqrt(n))) \
        if total else 0.0
    return min(1.0, 3 * min(uniformity, runs, serial)), written_chance(token, encoding)


def random_parts(token: str, least_random: float, start: int = 0) -> list[tuple[int, int, str, int]]:
    """Random-looking parts of a string as (start, end, band, step): all of it, or else those
    between separators. Of the two kinds of separators, the one that sets the least written-like
    part free is used."""
    if len(token) < LEAST_LENGTH:
        return []
    encoding = infer_encoding(token)
    if encoding:
        uniform, written = battery(token, encoding)
        if uniform >= least_random:
            step = min(STEPS, int(-10 * math.log10(max(written, 1e-300))))
            return [(start, start + len(token), f"{encoding}:{int(math.log2(len(token)))}", step)]
    best: list[tuple[int, int, str, int]] = []
    for signs in SEPARATORS:
        if signs.search(token):
            found, at = [], 0
            for part in signs.split(token):
                found += random_parts(part, least_random, start + at)
                at += len(part) + 1
            best = max(best, found, key=lambda f: max((x[3] for x in f), default=-1))
    return best


def scan_text(text: str, least_random: float) -> tuple[list, list]:
    """Base spans as (start, kind, end), and random-looking ones as (start, end, band, step)."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base.sort()
    found = []
    for m in CANDIDATE.finditer(text):
        if any(s < m.end() and m.start() < e for s, _, e in base):
            continue
        token = m[0].rstrip("=")
        for start, stop, band, step in random_parts(token, least_random):
            # padding belongs to the part before it
            found.append((m.start() + start, m.end() if stop == len(token) else m.start() + stop, band, step))
    return base, found


def _scan(least_random: float):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base, found = scan_text(text or "", least_random)
                kinds = [k for _, k, _ in base]
                joined = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in base)
                rows.append((None if pd.isna(doc_id) else int(doc_id), kinds.count(0), kinds.count(1),
                             kinds.count(2), hashlib.sha256(joined.encode()).hexdigest(), base, found))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex",
                                              "base_sha256", "base", "found"]
                               ).astype({"doc_id": "Int64"})
    return scan


def find_secrets(docs: DataFrame, discovery_rate: float = 0.01,
                 least_random: float = 0.001) -> DataFrame:
    """Secrets of every document.

    ``docs``: doc_id, text; other columns are ignored. Returns doc_id, n_assign,
    n_access, n_hex, base_sha256 (of the pattern spans) and spans: an array of
    (start, kind, end) in code points, end exclusive, sorted; kind indexes ``KINDS``.
    Null and empty texts hold none, repeated rows are returned as often as they come,
    and an empty table gives an empty result. ``discovery_rate`` bounds the expected
    share of false ones among the spans found by randomness.
    """
    scanned = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInPandas(_scan(least_random), SCHEMA))
    counts = (scanned.select(F.explode("found").alias("f"))
              .groupBy("f.band", "f.step").agg(F.count(F.lit(1)).alias("n")))
    band = Window.partitionBy("band")
    # the rule accepts the largest p with p <= rate * rank / all; a step holds 400 values at most
    accepted = (counts.withColumn("rank", F.sum("n").over(band.orderBy(F.desc("step"))))
                .withColumn("all", F.sum("n").over(band))
                .where(F.pow(F.lit(10.0), -F.col("step") / 10) <=
                       F.lit(discovery_rate) * F.col("rank") / F.col("all"))
                .groupBy("band").agg(F.min("step").alias("least")))
    # one row per encoding and power of two of the length: a few hundred at most
    limits = accepted.agg(F.map_from_entries(F.collect_list(F.struct("band", "least")))
                          .alias("limits")).first()["limits"]
    least = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair]) if limits \
        else F.create_map().cast("map<string,int>")
    random = F.transform(F.filter("found", lambda f: f["step"] >= least[f["band"]]),
                         lambda f: F.struct(f["start"].alias("start"), F.lit(3).alias("kind"),
                                            f["stop"].alias("stop")))
    return scanned.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                          F.array_sort(F.concat("base", random)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, spans written as kind:start:end."""
    kinds = F.array(*map(F.lit, KINDS))
    text = F.transform("spans", lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["stop"].cast("string")))
    return find_secrets(documents(spark, folder)).withColumn("spans", F.array_join(text, ","))
