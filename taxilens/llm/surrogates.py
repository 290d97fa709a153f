"""Replace personal data in texts by keyed surrogates of the same type, script and format.

Every entity is turned into its surrogate by a keyed permutation of its characters that
keeps each one's class: digits stay digits, vowels vowels, capitals capitals, Cyrillic
Cyrillic. A permutation never gives two entities of a format the same surrogate, and the
same entity has the same surrogate in every document, so the text stays coherent without any table
that grows with the corpus. Address numbers stay valid octets, card numbers keep
their check digit right (or wrong), given names stay given names of their gender.
``shared_surrogates`` checks a result for surrogates that stand for several entities.

Found are e-mail addresses, phone numbers, card numbers, IPv4 addresses, US social security
numbers, access keys with a known prefix, secrets after a word such as token or password, and names after a title
together with all other places where a text has a part of such a name. Digits without a break count as a card only with a valid check digit.
Null texts stay null and empty ones empty. Rows are independent: repeated rows get equal
results. Other input columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that may stand in for each other.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáéèêëíîïóôöúùûü", "ÀÂÄÁÉÈÊËÍÎÏÓÔÖÚÙÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)
PLACE = {c: (letters, i) for letters in CLASSES for i, c in enumerate(letters)}
HEX = {c: (letters, i) for letters in ("0123456789abcdef", "ABCDEF") for i, c in enumerate(letters)}

#: Given names by gender and script; a name is replaced by another one of its row.
GIVEN_NAMES = (
    "Adam Carlos David Felix Hans Hugo James John Jean Karl Louis Luis Martin Paul Peter Pierre Robert Thomas".split(),
    "Alice Anna Carla Clara Elena Emma Eva Julia Laura Lucia Maria Marie Nina Paula Rosa Sarah Sofia Susan".split(),
    "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Анна Вера Елена Ирина Мария Надежда Наталья Ольга Светлана Татьяна".split(),
)

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What each kind of entity looks like; group 1, where there is one, is the part to replace.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"""(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3})["']?([^\s"']{8,})""",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!-?\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3} ?\(\d{1,4}\) ?\d{3,4}[ -]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\.?\d)",
    "access_key": r"\b(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-)([A-Za-z0-9_-]{16,})",
    "name": r"\b(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа)\.? ([^\W\d_]{2,40}(?: [A-ZÀ-ÖØ-ÞА-Я][^\W\d_]{1,40})?)",
}
#: A text without any of these has no entity of the kind.
NEEDS = {
    "email": "@", "secret": "=:", "ip": ".", "ssn": "-", "phone": "+-",
    "access_key": ("AKIA", "ASIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xoxa-", "xoxb-", "xoxp-", "sk-"),
}
ROUNDS = 6
#: Bytes that every part of a permutation hashes anew; more are hashed once, so that long secrets take linear time.
MOST_HASHED = 4096


def permuted(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Keyed permutation of value lists with the given ranges: two halves shift each other in turn."""
    values, half = list(values), (len(values) + 1) // 2
    for turn in range(ROUNDS):
        steady, moving = (range(half), range(half, len(values))) if turn % 2 else (range(half, len(values)), range(half))
        said = repr((turn, sizes, [values[i] for i in steady])).encode()
        if len(said) > MOST_HASHED:
            said = hashlib.blake2b(said, key=key).digest()
        shifts = b"".join(hashlib.blake2b(said, key=key, salt=n.to_bytes(4, "big")).digest() for n in range(len(moving) // 16 + 1))
        for n, i in enumerate(moving):
            values[i] = (values[i] + int.from_bytes(shifts[4 * n : 4 * n + 4], "big")) % sizes[i]
    return values


def reshaped(text: str, key: bytes, places: dict = PLACE) -> str:
    """Every character replaced by one of its class, others kept."""
    at = [i for i, c in enumerate(text) if c in places]
    new = permuted([places[text[i]][1] for i in at], [len(places[text[i]][0]) for i in at], key)
    out = list(text)
    for i, value in zip(at, new):
        out[i] = places[text[i]][0][value]
    return "".join(out)


def check_digit(digits: str) -> int:
    """The last digit that makes a card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def is_entity(kind: str, found: str) -> bool:
    """Whether a match is what it looks like: time stamps and article numbers are as long as card numbers."""
    return kind != "card" or not found.isdecimal() or int(found[-1]) == check_digit(found[:-1])


def card_surrogate(card: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", card)
    body = reshaped(digits[:-1], key)
    new = iter(body + str((int(digits[-1]) - check_digit(digits[:-1]) + check_digit(body)) % 10))
    return re.sub(r"\d", lambda _: next(new), card)


def name_surrogate(name: str, key: bytes) -> str:
    def renamed(word: str) -> str:
        for names in GIVEN_NAMES:
            if word in names:
                return names[(names.index(word) + 1 + key[0] % (len(names) - 1)) % len(names)]
        new = reshaped(word, key)
        while any(new in names for names in GIVEN_NAMES):  # a given name's place is taken: go on to the next in the cycle
            new = reshaped(new, key)
        return new

    return " ".join(map(renamed, name.split(" ")))


def email_surrogate(email: str, key: bytes) -> str:
    user, _, host = email.lower().partition("@")
    host, _, top = host.rpartition(".")
    return f"{reshaped(user, key)}@{reshaped(host, key)}.{top}"


SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "email": email_surrogate,
    "secret": lambda secret, key: reshaped(secret, key, HEX if re.fullmatch("[0-9a-f]+|[0-9A-F]+", secret) else PLACE),
    "ip": lambda ip, key: ".".join(map(str, permuted([int(n) for n in ip.split(".")], [256] * 4, key))),
    "card": card_surrogate,
    "name": name_surrogate,
}


class Replacer:
    """Finds entities in texts and replaces them under one secret key."""

    def __init__(self, secret: str):
        self.keys = {kind: hashlib.blake2b(kind.encode(), key=secret.encode()[:64]).digest()[:32] for kind in PATTERNS}
        self.patterns = [(kind, re.compile(pattern), NEEDS.get(kind)) for kind, pattern in PATTERNS.items()]

    def surrogate(self, kind: str, entity: str) -> str:
        return SURROGATES.get(kind, reshaped)(entity, self.keys[kind])

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with all entities replaced, and what was replaced: kind, start and end in the old text, surrogate."""
        found, taken = [], []
        for kind, pattern, needs in self.patterns:
            if needs and not any(part in text for part in needs):
                continue
            for match in pattern.finditer(text):
                start, end = match.span(match.re.groups)
                if is_entity(kind, text[start:end]):
                    taken.append((start, len(taken), end, kind))
        if names := {word for start, _, end, kind in taken if kind == "name" for word in text[start:end].split(" ") if word[0].isupper()}:
            mentions = re.finditer(rf"(?<!\w)(?:{'|'.join(sorted(names, key=len, reverse=True))})(?!\w)", text)
            taken += [(match.start(), len(taken), match.end(), "name") for match in mentions]
        position, out = 0, []
        for start, _, end, kind in sorted(taken):
            if start < position:
                continue  # part of an entity that begins earlier
            new = self.surrogate(kind, text[start:end])
            out += [text[position:start], new]
            found.append({"kind": kind, "start": start, "end": end, "surrogate": new})
            position = end
        return "".join([*out, text[position:]]), found


def replace_entities(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its entities replaced: doc_id, text, n_entities and entities (kind, start, end, surrogate)."""
    entity = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(secret)
        for batch in batches:
            results = [(None, []) if t is None else replacer.replace(t) for t in batch.column(1).to_pylist()]
            texts, entities = pa.array([t for t, _ in results], pa.string()), pa.array([e for _, e in results], pa.list_(entity))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, entities], ["doc_id", "text", "entities"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fields = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("surrogate", "string")
    schema = T.StructType([rows.schema["doc_id"]]).add("text", "string").add("entities", T.ArrayType(fields))
    return rows.mapInArrow(replaced, schema).select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")


def shared_surrogates(originals: DataFrame, replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity; none are expected.

    Joins the texts before and after by doc_id and compares entities without regard to case.
    """
    entities = originals.select("doc_id", F.col("text").alias("old")).join(replaced.select("doc_id", F.explode("entities").alias("e")), "doc_id")
    old = F.lower(F.expr("substring(old, e.start + 1, e.end - e.start)"))
    return entities.groupBy("e.kind", "e.surrogate").agg(F.min(old).alias("one"), F.max(old).alias("other")).where("one <> other")


def run_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with personal data replaced, under the key that the session names in taxilens.surrogates.key.

    Without one, a key is drawn for this run alone, and nobody can undo the replacements.
    """
    key = spark.conf.get("taxilens.surrogates.key", None) or secrets.token_hex(32)
    return replace_entities(spark.read.parquet(f"{tables}/documents.parquet"), key)
