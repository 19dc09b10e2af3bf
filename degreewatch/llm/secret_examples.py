"""Synthetic labelled findings to bootstrap a model until manually reviewed findings are available.

Random credentials in common formats and hard negatives are embedded in text from the corpus.
All values are generated here; none is a real credential.
"""

import base64
import json
import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, xxhash64

from degreewatch.llm.batches import utf8
from degreewatch.llm.secret_rules import CONTEXT_CHARACTERS, find_candidates
from degreewatch.llm.tables import sample_by_hash
from degreewatch.llm.words import decode_utf8

FINDING_SCHEMA = (
    "kind STRING, before STRING, value STRING, after STRING, is_secret BOOLEAN"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_WORDS = (
    "account admin backup blue build cache client config data default draft error event file final"
    " green handler image index item list manager model night order page photo report request river"
    " server service session summer table test tiger update user value version view winter"
).split()
# Provider-specific API key prefixes.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "SG.",
)
# Context templates for credentials and hard negatives.
_KEY_TEMPLATES = (
    *('token = "{}"', "api_key: {}", "SECRET_KEY={}", '"access_key": "{}"', "auth={}"),
    *(
        "Authorization: Bearer {}",
        "X-Api-Key: {}",
        "credentials = '{}'",
        "the private key is {}",
    ),
)
_PASSWORD_TEMPLATES = (
    *('password = "{}"', "pwd={}", "DB_PASS={}", "passphrase: {}", '"passwd": "{}"'),
    *("postgres://app:{}@db.example.com/main", "https://admin:{}@example.org"),
)
_DIGEST_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    "checksum {}",
    "ETag: {}",
    "request id {}",
    "id={}",
)
_SETTING_TEMPLATES = (
    "sort_key = {}",
    "author: {}",
    "keywords: {}",
    "tokenizer={}",
    "passenger: {}",
)


def generate_training_findings(
    documents: DataFrame, examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``examples`` snippets with context from ``documents`` and label their findings."""
    clean_texts = _sample_clean_text(documents, examples // 8)
    rng = Random(seed)
    snippets, secret_spans = [], []
    for i in range(examples):
        is_secret = i % 2 == 0
        template, value = (
            _generate_credential(rng) if is_secret else _generate_hard_negative(rng)
        )
        prefix, suffix = template.split("{}")
        prefix = _random_context(clean_texts, rng) + rng.choice(" \n") + prefix
        snippets.append(
            prefix
            + value
            + suffix
            + rng.choice(" \n")
            + _random_context(clean_texts, rng)
        )
        secret_spans.append(range(len(prefix), len(prefix) + len(value) * is_secret))
    findings = [
        (
            match.kind,
            match.before,
            match.value,
            match.after,
            match.start in secret_spans[match.row],
        )
        for match in find_candidates(pa.array(snippets, pa.binary()))
    ]
    return documents.sparkSession.createDataFrame(findings, FINDING_SCHEMA)


def _sample_clean_text(documents: DataFrame, n_samples: int) -> list[str]:
    """Sample up to ``n_samples`` document prefixes, dropping any with a candidate secret."""
    prefixes = documents.select(
        substring(col("text").cast("string"), 1, 200).alias("text")
    )
    sampled = sample_by_hash(
        prefixes.withColumn("lot", xxhash64("text")), n_samples
    ).select(utf8("text"))
    texts = sampled.toArrow()["text"].combine_chunks()
    flagged_rows = {match.row for match in find_candidates(texts)}
    return [
        text for row, text in enumerate(decode_utf8(texts)) if row not in flagged_rows
    ]


def _random_context(texts: list[str], rng: Random) -> str:
    text = (
        rng.choice(texts)
        if texts and rng.random() < 0.7
        else " ".join(rng.sample(_WORDS, 9))
    )
    return text[rng.randrange(len(text) + 1) :][:CONTEXT_CHARACTERS]


def _generate_credential(rng: Random) -> tuple[str, str]:
    claims = _base64(
        json.dumps({"sub": rng.choice(_WORDS), "exp": rng.getrandbits(31)}).encode()
    )
    known_format_tokens = (
        rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC + "-_", 20, 48),
        rng.choice(("AKIA", "ASIA"))
        + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
        ".".join(
            [
                _base64(b'{"alg":"HS256","typ":"JWT"}'),
                claims,
                _base64(rng.randbytes(32)),
            ]
        ),
    )
    passwords = (
        _random_string(rng, _ALPHANUMERIC + "!#$%&*", 8, 20),
        rng.choice(_WORDS).title() + _random_string(rng, string.digits + "!#$", 3, 6),
    )
    return rng.choice(
        (
            (
                rng.choice(("{}", rng.choice(_KEY_TEMPLATES))),
                rng.choice(known_format_tokens),
            ),
            (rng.choice(_KEY_TEMPLATES), _random_token(rng)),
            (rng.choice(_PASSWORD_TEMPLATES), rng.choice(passwords)),
        )
    )


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    words = rng.sample(_WORDS, 4)
    number = rng.randrange(3000)
    identifiers = (
        words[0]
        + "".join(word.title() for word in words[1:])
        + rng.choice(("", "V2", "64")),
        f"/{words[0]}/{words[1]}{number}/{words[2]}_{words[3]}.{rng.choice(('py', 'html', 'jpg'))}",
        f"https://www.example.com/{words[0]}/{words[1]}-{words[2]}{number}",
        f"{words[0]}.{number}@{words[1]}{number % 10}.example.{rng.choice(('com', 'org', 'net'))}",
        f"{words[0]}-{words[1]}-{number % 9}.{number % 23}.{number % 7}rc1-x86_64.tar.gz",
        f"{words[0].upper()}{number}-{words[1].upper()}-{rng.randrange(10**6)}",
    )
    placeholders = (
        f"YOUR_{words[0].upper()}_KEY_HERE",
        f"<{words[0]}-password>",
        f"${{{words[0].upper()}}}",
        f"{words[0]}.get_{words[1]}()",
        rng.choice("x*X.") * rng.randint(6, 32),
        "[REDACTED]",
    )
    return rng.choice(
        (
            ("{}", rng.choice(identifiers)),
            (rng.choice(_DIGEST_TEMPLATES), _random_token(rng)),
            (
                rng.choice(("{}", *_DIGEST_TEMPLATES)),
                str(uuid.UUID(int=rng.getrandbits(128))),
            ),
            (
                rng.choice(_KEY_TEMPLATES + _PASSWORD_TEMPLATES),
                rng.choice(placeholders),
            ),
            (
                rng.choice(_SETTING_TEMPLATES),
                rng.choice((words[0].title(), "_".join(words[:2]))),
            ),
        )
    )


def _random_token(rng: Random) -> str:
    """Generate a random string that could be either a key or a digest, depending on context."""
    alphabet = rng.choice((_HEX, _HEX.upper(), _ALPHANUMERIC, _ALPHANUMERIC + "+/"))
    return _random_string(rng, alphabet, 16, 64)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _base64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")
