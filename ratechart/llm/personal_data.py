"""Detection and redaction of personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, number prefixes and
keywords such as "IBAN". A small parser for each PII type then finds the match boundaries around
each anchor and validates the match. No parser scans the same span twice, so runtime is linear in
the text length. No shuffle is needed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.llm.documents import sanitize_text
from ratechart.llm.per_text import apply_text_udf

Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class PiiType:
    """Detection rule for one type of PII.

    Attributes:
        anchors: Literal strings, at least one of which occurs in every match.
        leftwards: Characters over which a match can extend to the left of its anchor.
        shape: Regex matched from that position. Its "value" group, if present, defines the span.
        valid: Validator for the matched text. Invalid matches are dropped, not truncated.
        fallback: Whether to drop a match that is contained in a match of an earlier type.
    """

    name: str
    anchors: tuple[str, ...]
    shape: re.Pattern[str]
    leftwards: str = ""
    valid: Callable[[str], bool] = bool
    fallback: bool = False


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character in string.digits]


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    # Reject slices and scoped names in source code ("1::2", "add::face"), which also parse as IPv6.
    return found[4:5] == ":" and bool(_extract_digits(found))


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


def _is_iban(found: str) -> bool:
    iban = found.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _spellings(words: Iterable[str]) -> tuple[str, ...]:
    cases = (str.lower, str.upper, str.capitalize, str.title)
    return tuple(dict.fromkeys(case(word) for word in words for case in cases))


def _make_prefixed_pii_type(
    name: str,
    keywords: list[str],
    suffix_pattern: str,
    validator: Callable[[str], bool] = bool,
) -> PiiType:
    pattern = re.compile(rf"(?<![^\W_])(?i:{'|'.join(keywords)}){suffix_pattern}")
    return PiiType(name, _spellings(keywords), pattern, valid=validator)


_URL_SCHEMES = ["http://", "https://", "ftp://", "sftp://", "ssh://"]
_NUMBER_LABEL = r"(?i: ?(?:number|no\.?|nr\.?|id))?[ :#=]{1,4}"
_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace"
)

# Credentials with a well-known prefix. Maps each prefix to the regex for the remainder.
_CREDENTIAL_PATTERNS = {
    "AKIA": r"[A-Z0-9]{16}\b",
    "AIza": r"[\w-]{35}",
    "ghp_": r"[A-Za-z0-9]{36,}",
    "sk_live_": r"[A-Za-z0-9]{24,}",
    "xoxb-": r"[A-Za-z0-9-]{20,}",
    "-----BEGIN ": r"[A-Z ]{0,12}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{11,23}-----",
}

# The order of these types breaks ties between spans with the same start offset.
PII_TYPES = (
    PiiType(
        "email",
        ("@",),
        re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        leftwards=string.ascii_letters + string.digits + "._%+-",
    ),
    PiiType(
        "ip",
        tuple(f"{digit}." for digit in string.digits),
        re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
        leftwards=string.digits,
        valid=_is_ipv4,
    ),
    PiiType(
        "card",
        tuple(string.digits),
        re.compile(r"[0-9]++(?:[ -][0-9]++)*"),
        valid=_is_card,
    ),
    PiiType(
        "phone",
        tuple(f"+{digit}" for digit in string.digits),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        valid=_is_phone,
    ),
    PiiType(
        "url",
        _spellings(_URL_SCHEMES),
        re.compile(r"[A-Za-z]++://[^\s<>\"']*[^\s<>\"'.,;:!?)\]}]"),
    ),
    _make_prefixed_pii_type(
        "iban",
        ["iban"],
        _NUMBER_LABEL
        + r"(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _is_iban,
    ),
    _make_prefixed_pii_type(
        "account",
        ["account", "acct", "passport", "ssn"],
        _NUMBER_LABEL + r"(?P<value>[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})\b",
    ),
    _make_prefixed_pii_type(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
        r"[\"']? ?[=:] ?[\"']?(?P<value>[^\s\"',;]{8,})",
        lambda found: bool(_extract_digits(found)),
    ),
    PiiType(
        "ipv6",
        tuple(f"{digit}:" for digit in string.hexdigits),
        re.compile(r"(?<!\w)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}+(?!:?\w)"),
        leftwards=string.hexdigits,
        valid=_is_ipv6,
    ),
    PiiType(
        "street",
        tuple(f"{digit} " for digit in string.digits),
        re.compile(
            r"(?<![\w.-])[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,3}"
            rf"(?:{'|'.join(_STREET_TYPES.split())})\b"
        ),
        leftwards=string.digits,
    ),
    PiiType(
        "credential",
        tuple(_CREDENTIAL_PATTERNS),
        re.compile(
            rf"(?<![^\W_])(?:{'|'.join(map(''.join, _CREDENTIAL_PATTERNS.items()))})"
        ),
        fallback=True,
    ),
    # A card or phone number directly followed by another number matches as one and fails
    # validation. These two fallbacks use common digit groupings to find where it ends.
    PiiType(
        "grouped_card",
        tuple(string.digits),
        re.compile(
            r"(?<![\w.])[0-9]{4}"
            r"(?:[0-9]{10,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?![0-9])"
        ),
        valid=_is_card,
        fallback=True,
    ),
    PiiType(
        "grouped_phone",
        tuple(
            template.format(digit)
            for template in ("+{}", "({}", "{}-")
            for digit in string.digits
        ),
        re.compile(
            r"(?<![\w.-])(?:\+[0-9]{1,3}[ -]?)?"
            r"(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?!-?[0-9])"
        ),
        leftwards=string.digits,
        fallback=True,
    ),
)


@dataclass(frozen=True)
class PiiScanner:
    """Detects multiple PII types in a single pass over a text."""

    kinds: tuple[PiiType, ...] = PII_TYPES

    def spans(self, text: str) -> list[Span]:
        """Return (kind, start, end) for each match, sorted by start and then by type order.

        Offsets are in code points and end-exclusive. Matches of one type are leftmost and
        non-overlapping. Matches of different types may overlap.
        """
        matches = []
        cursors = [0] * len(self.kinds)
        for last_index, (anchor_length, ranks) in self._automaton.iter(text):
            for rank in ranks:
                pii_type = self.kinds[rank]
                start = last_index + 1 - anchor_length
                if start < cursors[rank]:
                    continue
                while start > cursors[rank] and text[start - 1] in pii_type.leftwards:
                    start -= 1
                if match := pii_type.shape.match(text, start):
                    cursors[rank] = match.end()
                    group = "value" if "value" in pii_type.shape.groupindex else 0
                    if pii_type.valid(match[group]):
                        matches.append((match.start(group), rank, match.end(group)))
        return list(self._uncovered(sorted(matches)))

    def redact(self, text: str) -> str:
        """Replace each match with a tag such as <EMAIL>. Overlapping matches share one tag."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _uncovered(self, found: list[tuple[int, int, int]]) -> Iterator[Span]:
        max_end = 0
        for start, rank, end in found:
            if end > max_end or not self.kinds[rank].fallback:
                yield self.kinds[rank].name, start, end
            max_end = max(max_end, end)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        ranks_by_anchor = defaultdict(list)
        for rank, pii_type in enumerate(self.kinds):
            for anchor in pii_type.anchors:
                ranks_by_anchor[anchor].append(rank)
        automaton = ahocorasick.Automaton()
        for anchor, ranks in ranks_by_anchor.items():
            automaton.add_word(anchor, (len(anchor), ranks))
        automaton.make_automaton()
        return automaton


def find_personal_data(
    docs: DataFrame, scanner: PiiScanner = PiiScanner()
) -> DataFrame:
    """Add a `spans` column with the output of `PiiScanner.spans`. Null texts get an empty array."""
    return docs.withColumn(
        "spans", apply_text_udf(scanner.spans, SPANS_TYPE, sanitize_text())
    )


def redact_personal_data(
    docs: DataFrame, scanner: PiiScanner = PiiScanner()
) -> DataFrame:
    """Replace all detected PII in the `text` column with tags. Null texts stay null."""
    redacted = apply_text_udf(scanner.redact, "string", sanitize_text())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def filter_spans(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given PII types."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
