"""Regex rules that detect secrets directly, and broader rules that find candidates to classify."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class Rule:
    """Extracts the last group of each leftmost regex match, if it is at least ``min_length`` long.

    ``hint`` is a prefilter pattern that must occur in both the text and each match. RE2 evaluates
    it on a whole batch at once, so most texts skip the slower search.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start, exclusive end and full-match start of each span, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= self.min_length and re.search(self.hint, match[0]):
                yield start, end, match.start()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        "[:=]",
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20, "AKIA"),
    Rule("hex", "[0-9a-f]{24,}", 24, "[0-9a-f]{24}"),
)
CANDIDATE_RULES = (
    Rule(
        "setting",
        r"(?i)(?:pass|pwd|secret|token|key|auth|credential)\w{0,20}"
        r"""["']? *[:=] *["']?([^\s"']+)""",
        6,
        "[:=]",
    ),
    Rule("login", r"://[^\s:/@]+:([^\s/@]+)@", 4, "://"),
    Rule(
        "opaque",
        r"[\w+/][\w+/.-]{14,}[\w+/]=*",
        16,
        "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)


class Candidate(NamedTuple):
    """A potential secret in one row of a batch, with its surrounding context."""

    row: int
    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str
    match_start: int


def find_candidates(texts: pa.Array) -> list[Candidate]:
    """Return the candidate secrets in UTF-8 texts, sorted by row, start and rule.

    Base rule matches may overlap. A candidate rule adds only spans that earlier matches do not
    fully cover.
    """
    rules = BASE_RULES + CANDIDATE_RULES
    has_hint = {
        hint: pc.match_substring_regex(texts, hint) for hint in {r.hint for r in rules}
    }
    rule_mask = np.stack(
        [has_hint[rule.hint].to_numpy(zero_copy_only=False) for rule in rules], axis=1
    )
    candidates = []
    for row in np.flatnonzero(rule_mask.any(axis=1)).tolist():
        text = texts[row].as_py().decode(errors="replace")
        covered = np.zeros(len(text), bool)
        for rule in (rules[index] for index in np.flatnonzero(rule_mask[row])):
            for start, end, match_start in rule.spans(text):
                if rule.kind in BASE_KINDS or not covered[start:end].all():
                    covered[start:end] = True
                    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                    value = text[start:end]
                    after = text[end : end + CONTEXT_CHARACTERS]
                    candidates.append(
                        Candidate(
                            row,
                            rule.kind,
                            start,
                            end,
                            before,
                            value,
                            after,
                            match_start,
                        )
                    )
    return sorted(candidates, key=lambda candidate: (candidate.row, candidate.start))
