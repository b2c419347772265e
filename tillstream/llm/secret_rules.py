"""Secret detection rules, each versioned by a hash of its definition."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillstream.llm.expressions import prefix_sums


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose capture ``group`` is the secret. The group must end where the match ends.

    Matches are leftmost-first and non-overlapping. A match whose secret is shorter than
    ``min_length`` is dropped, and its text is not searched again. A finding spans the secret, or
    the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier derived from the rule's definition, so that editing the rule triggers a rescan."""
        definition = f"{'whole|' if self.whole_match else ''}{self.group}|{self.min_length}|{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return findings as (``rule``, ``start``, ``end``) with code point offsets, or null if nothing matches."""

        def get_lengths(parts: Column) -> Column:
            return transform(parts, lambda part: F.length(part))

        def build_finding(end: Column, length: Column) -> Column:
            return struct(
                lit(self.version).alias("rule"),
                (end - length).alias("start"),
                end.alias("end"),
            )

        gap_lens = get_lengths(split(text, self.pattern))
        match_lens, secret_lens = (
            get_lengths(regexp_extract_all(text, lit(self.pattern), i))
            for i in (0, self.group)
        )
        ends = prefix_sums(
            zip_with(gap_lens, match_lens, lambda gap, match: gap + match)
        )
        spans = zip_with(
            ends, match_lens if self.whole_match else secret_lens, build_finding
        )
        valid_spans = zip_with(
            spans,
            secret_lens,
            lambda span, length: when(length >= self.min_length, span),
        )
        return when(text.rlike(self.pattern), array_compact(valid_spans))


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Match credential assignments (name through value), access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 2, 8, whole_match=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}[A-Za-z0-9+/=\s]*+-----END {_KEY_LABEL}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}+=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)
