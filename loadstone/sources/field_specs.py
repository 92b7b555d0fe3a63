"""Field specs and vocabulary for generating synthetic documents."""

import dataclasses
import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import collect_bounded
from loadstone.functions.draws import RandomDraws
from loadstone.functions.text import strip
from loadstone.schema import (
    DEFAULT_SEED,
    ARRAY_SUFFIX,
    TIMESTAMP_SUFFIX,
    is_text_field,
    get_type_suffix,
)
from loadstone.sources.config import file_lines

# Skewed values are sampled from this many Zipf ranks, regardless of the spec's cardinality.
ZIPF_RANKS = 30_000
# Specs and vocabulary are held in memory, so their sizes are capped.
MAX_SPEC_LINES = 10_000
MAX_VOCABULARY = 2_000_000


def _parse_bounded_int(
    text: str, label: str, min_value: int, max_value: int = 2**31 - 1
) -> int:
    if not re.fullmatch("-?[0-9]+", text) or not min_value <= int(text) <= max_value:
        raise ValueError(
            f"the {label} must be a whole number in {min_value}..{max_value}, not {text!r}"
        )
    return int(text)


@dataclasses.dataclass(frozen=True)
class FieldSpec:
    """The value distribution of a synthetic field. The suffix of ``name`` determines its data type."""

    name: str
    cardinality: int
    null_pct: int = 0
    skewed: bool = False
    max_words: int = 20

    @classmethod
    def parse(cls, line: str) -> Self:
        """Parse ``name type:avgsz:card:dist:pct_null[:mapfile]``, followed by ``max_words`` for text fields."""
        name, *rest = line.split() or [""]
        if get_type_suffix(name) is None:
            raise ValueError(f"the field name {name!r} has no type suffix")
        if len(rest) != (2 if is_text_field(name) else 1):
            raise ValueError(
                f"{name} needs a spec and, only if it is a text, a number of words"
            )
        parts = rest[0].split(":")
        if len(parts) not in (5, 6):
            raise ValueError(
                f"the spec of {name} has {len(parts)} pieces instead of 5 or 6"
            )
        value_type, average_size, cardinality, distribution, null_pct = parts[:5]
        if value_type not in ("i", "l", "f", "d", "s"):
            raise ValueError(f"{name} has the unknown type {value_type!r}")
        if distribution not in ("u", "z"):
            raise ValueError(f"{name} has the unknown distribution {distribution!r}")
        _parse_bounded_int(average_size, "average size", 0)
        return cls(
            name,
            _parse_bounded_int(cardinality, "cardinality", 1),
            _parse_bounded_int(null_pct, "null percentage", 0, 100),
            distribution == "z",
            (
                _parse_bounded_int(rest[1], "number of words", 1)
                if is_text_field(name)
                else cls.max_words
            ),
        )

    @property
    def draws_words(self) -> bool:
        """Whether the values are sampled from the vocabulary."""
        return is_text_field(self.name) or get_type_suffix(self.name) in (
            "_s",
            ARRAY_SUFFIX,
        )

    @property
    def possible_values(self) -> int:
        """The number of distinct values (words, for text fields) that the field is sampled from."""
        return (
            ZIPF_RANKS
            if self.skewed and get_type_suffix(self.name) != "_b"
            else self._uniform_values
        )

    @property
    def allowed_values(self) -> int:
        """The maximum number of distinct values (words, for text fields) that dataset validation allows."""
        return ZIPF_RANKS if is_text_field(self.name) else self._uniform_values

    @property
    def _uniform_values(self) -> int:
        suffix = get_type_suffix(self.name)
        if suffix in ("_l", TIMESTAMP_SUFFIX):
            return 2 * self.cardinality - 1
        return 2 if suffix == "_b" else self.cardinality


def read_field_specs(conf: DataFrame, skip_malformed: bool = False) -> list[FieldSpec]:
    """Read ``fields.spec``, keeping the first spec per field. Malformed lines raise unless ``skip_malformed``."""
    lines = (
        file_lines(conf, "fields.spec")
        .where(~strip("line").rlike(r"^(#|\z)"))
        .orderBy("line_no")
    )
    specs: dict[str, FieldSpec] = {}
    for line in collect_bounded(lines.select("line"), MAX_SPEC_LINES, "field specs"):
        try:
            spec = FieldSpec.parse(line)
        except ValueError:
            if not skip_malformed:
                raise
        else:
            specs.setdefault(spec.name, spec)
    return list(specs.values())


def read_vocabulary(
    conf: DataFrame, specs: Sequence[FieldSpec], seed: int = DEFAULT_SEED
) -> list[str]:
    """Return the trimmed, non-empty lines of ``words.txt`` in random order, up to the number that ``specs`` need."""
    vocab_size = max(
        (spec.possible_values for spec in specs if spec.draws_words), default=0
    )
    words = (
        file_lines(conf, "words.txt")
        .select("line_no", strip("line").alias("word"))
        .where(F.col("word") != "")
    )
    sampled = words.orderBy(
        RandomDraws(seed, "line_no", "word").bits("shuffle"), "line_no"
    ).limit(vocab_size)
    return collect_bounded(
        sampled.select("word"), MAX_VOCABULARY, "vocabulary words in use"
    )
