"""Detect and mask credentials, with all rules compiled into a single automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.automaton import SEPARATOR, Automaton
from quayside.llm.texts import TextBuffer, with_text_columns


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the non-overlapping, leftmost-longest matches of ``pattern``.

    If ``keep`` is set, a match that does not also fully match it is consumed but not reported.
    """

    kind: str
    pattern: str
    keep: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
_PEM_LABEL = "([A-Z]+ )*PRIVATE KEY( BLOCK)?-----"
# Line breaks are escaped when a key is embedded in JSON or source code.
_PEM_SEPARATOR = r"(\s|\\+[rn])+"
_PEM_HEADER = (
    rf"-----BEGIN {_PEM_LABEL}({_PEM_SEPARATOR}(Proc-Type|DEK-Info): [\w,-]+)*"
)
_ARMOR_HEADERS = rf"({_PEM_SEPARATOR}(Version|Comment): (-?[^\r\n\\-])*)*"
_PEM_FULL_BODY = rf"{_ARMOR_HEADERS}[A-Za-z0-9+/=\s\\]*-----END {_PEM_LABEL}"
# If the END marker is missing, keep matching base64 lines that are too long to be ordinary words.
_PEM_TRUNCATED_BODY = rf"({_PEM_SEPARATOR}[A-Za-z0-9+/=]{{32,}})+"

# Values assigned to a sensitive name, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN + "+", keep=_ASSIGNMENT_PATTERN + "{6,}"),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key", f"{_PEM_HEADER}({_PEM_FULL_BODY}|{_PEM_TRUNCATED_BODY})?"
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", keep=r"gh._.{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", keep=r"xox.-.{10,}"),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("url_login", r"://[\w.%+-]+:[\w.%+~!$&*=-]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, *, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every match.

    Each text is scanned in full. Offsets are zero-based, in code points and end-exclusive. Matches
    are sorted by start, then by rule order. Matches of different kinds may overlap.

    Null and empty texts produce an empty list. All rows are preserved, including duplicates, and
    empty input produces empty output.
    """
    scanner = SecretScanner(rules)
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_text_columns(
        docs, text, schema, lambda: lambda texts: [scanner.find(texts)]
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``mask`` and add an ``n_secrets`` count.

    Overlapping secrets share one mask. Texts without secrets, including nulls, are unchanged.
    """
    scanner = SecretScanner(rules)

    def mask_batch(texts: list[bytes]) -> list[object]:
        secrets = scanner.find_bytes(texts)
        masked = (
            _mask_spans(*pair, mask.encode())
            for pair in zip(texts, secrets, strict=True)
        )
        return [list(zip(map(len, secrets), masked, strict=True))]

    schema = "n_secrets struct<count: bigint, masked: binary>"
    scanned = with_text_columns(docs, text, schema, lambda: mask_batch)
    masked = F.coalesce(F.col("n_secrets.masked").cast("string"), column(text))
    return scanned.withColumns({text: masked, "n_secrets": F.col("n_secrets.count")})


class SecretScanner:
    """Scans texts for secrets using a compiled set of rules.

    A single reverse pass over all bytes finds the candidate match starts for every rule. The text
    is then scanned forward only from those positions to find where each match ends.
    """

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [rule.pattern for rule in rules]
        self._kinds = [rule.kind for rule in rules]
        self._starts = Automaton.finding_starts(patterns)
        self._ends = Automaton.matching(
            patterns + [rule.keep or rule.pattern for rule in rules]
        )
        is_self_loop = (
            self._ends.transitions == np.arange(len(self._ends.accepts))[:, None]
        )
        self._is_dead = (is_self_loop.all(axis=1) & (self._ends.accepts == 0)).tolist()
        self._accepted = self._ends.accepts.tolist()

    def find(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as ``(kind, start, end)`` with code point offsets."""
        secrets = self.find_bytes(texts)
        for text, spans in zip(texts, secrets, strict=True):
            if spans and not text.isascii():
                kinds, *bounds = zip(*spans, strict=True)
                continuations = np.flatnonzero(
                    np.frombuffer(text, np.uint8) >> 6 == 0b10
                )
                spans[:] = zip(
                    kinds, *(bounds - np.searchsorted(continuations, bounds)).tolist()
                )
        return secrets

    def find_bytes(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as ``(kind, start, end)`` with byte offsets."""
        buffer = TextBuffer.join(texts)
        data = buffer.data.copy()
        data[buffer.starts - 1] = data[-8:] = SEPARATOR
        states = self._starts.states(data[::-1])[::-1]
        starts = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[starts]]
        secrets = [[] for _ in texts]
        matches = (
            (start, rule_idx, end)
            for rule_idx in range(len(self._kinds))
            for start, end in self._matches(
                data.data, starts[rule_masks >> rule_idx & 1 == 1], rule_idx
            )
        )
        for start, rule_idx, end in sorted(matches):
            text_idx = buffer.ends.searchsorted(end)
            base = int(buffer.starts[text_idx])
            secrets[text_idx].append((self._kinds[rule_idx], start - base, end - base))
        return secrets

    def _matches(
        self, text: memoryview, starts: np.ndarray, rule_idx: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a rule's reported matches, skipping starts inside a match (often one per byte)."""
        end = 0
        while (next_idx := starts.searchsorted(end)) < len(starts):
            start = int(starts[next_idx])
            end, should_report = self._longest(text, start, rule_idx)
            if should_report:
                yield start, end

    def _longest(self, text: memoryview, start: int, rule_idx: int) -> tuple[int, bool]:
        """Return the end of the rule's longest match at ``start`` and whether to report it."""
        transitions = self._ends.transitions.data
        state = 0
        end = start
        accept_mask = 0
        for pos in range(start, len(text)):
            state = transitions[state, text[pos]]
            if self._is_dead[state]:
                break
            if self._accepted[state] >> rule_idx & 1:
                end, accept_mask = pos + 1, self._accepted[state]
        return end, bool(accept_mask >> (len(self._kinds) + rule_idx) & 1)


def _mask_spans(
    text: bytes, spans: list[tuple[str, int, int]], mask: bytes
) -> bytes | None:
    if not spans:
        return None
    segments, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*segments, text[max_end:]])
