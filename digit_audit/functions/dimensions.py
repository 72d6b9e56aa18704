"""The seven digit tests ("dimensions") and their names.

Every other module is driven from ``DIMENSIONS``: its order is the order of
output columns, its domains are the histogram bins, and its names feed the
recoding of externally produced summaries.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dimension:
    code: str          # short code used as a column name
    title: str         # English title-case display name
    sentence: str      # English sentence-case name, as in test reports
    chinese: str       # Chinese name as spelled by the summary exports
    lo: int            # smallest bin
    hi: int            # largest bin
    base: int          # radix of the digit
    role: str          # 'core', 'secondary' or 'normal' in the verdict rule

    @property
    def n_bins(self) -> int:
        return self.hi - self.lo + 1


# The seven digit tests: code, display names, Chinese name, bin domain, radix and role.
DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("d1", "First Digit (Decimal)", "First digit (decimal)", "第一位(十进制)", 1, 9, 10, "core"),
    Dimension("d12", "First Two Digits (Decimal)", "First two digits (decimal)", "前两位(十进制)", 10, 99, 10, "normal"),
    Dimension("d123", "First Three Digits (Decimal)", "First three digits (decimal)", "前三位(十进制)", 100, 999, 10, "normal"),
    Dimension("d2", "Second Digit (Decimal)", "Second digit (decimal)", "第二位(十进制)", 0, 9, 10, "normal"),
    Dimension("d3", "Third Digit (Decimal)", "Third digit (decimal)", "第三位(十进制)", 0, 9, 10, "normal"),
    Dimension("oct1", "First Digit (Octal)", "First digit (octal)", "第一位(八进制)", 1, 7, 8, "secondary"),
    Dimension("hex1", "First Digit (Hexadecimal)", "First digit (hexadecimal)", "第一位(十六进制)", 1, 15, 16, "secondary"),
)

BY_CODE: dict[str, Dimension] = {d.code: d for d in DIMENSIONS}
CODES: tuple[str, ...] = tuple(d.code for d in DIMENSIONS)
DECIMAL_CODES: tuple[str, ...] = ("d1", "d12", "d123", "d2", "d3")
SECONDARY_CODES: tuple[str, ...] = ("oct1", "hex1")
NORMAL_CODES: tuple[str, ...] = ("d12", "d2", "d3", "d123")

# Some summary exports carry U+1474 where the character 制 (U+5236) was meant.
MISSPELLED_ZHI = "ᑴ"


def name_aliases() -> dict[str, str]:
    """Every accepted spelling of a dimension name, mapped to its code.

    Accepted: English title case, English sentence case, the Chinese name with
    制 or with U+1474 in its place, and the code itself.
    """
    aliases: dict[str, str] = {}
    for d in DIMENSIONS:
        for name in (d.title, d.sentence, d.chinese, d.chinese.replace("制", MISSPELLED_ZHI), d.code):
            aliases[name] = d.code
    return aliases
