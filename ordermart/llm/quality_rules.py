"""Quality rules: a table of thresholds compiled into one projection.

Every text is measured once (length, symbols, stop words, repeated lines and
phrases) and judged by all rules in the same pass: no shuffle and no user
functions, so a new rule costs one comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import bind, col, packed, unpacked

SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in that is was for on with as by at an it be this from or
der die und den das von zu mit ist im für auf ein eine nicht dem des
le la les et des en du une est pour que dans qui par sur un
el los de y las del se con una por para su
""".split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie within the bounds; a missing bound does not limit it."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, measures: Column) -> Column:
        value = measures.getField(self.measure)
        checks = [value < self.least] if self.least is not None else []
        checks += [value > self.most] if self.most is not None else []
        out = F.lit(False)
        for check in checks:
            out = out | check
        return out


# Bounds that any usable text meets, whatever its kind.
BASE_RULES = (
    Rule("too few words", "n_words", least=50),
    Rule("repeated phrases", "repeat_ratio", most=0.5),
)
# Bounds on the ratios of running prose.
PROSE_RULES = (
    Rule("word length", "mean_word_chars", least=2.0, most=12.0),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("shouting", "exclamation_ratio", most=0.2),
    Rule("no stop words", "stop_word_ratio", least=0.04),
    Rule("repeated lines", "dup_line_ratio", most=0.4),
)


def _with_twin(sorted_values: Column, key: Callable[[Column], Column]) -> Column:
    """Elements whose left or right neighbour has the same key."""

    def twin(x: Column, j: Column) -> Column:
        return (key(F.get(sorted_values, j - 1)) == key(x)) | (key(F.get(sorted_values, j + 1)) == key(x))

    return F.filter(sorted_values, twin)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first occurrence included.

    Windows are hashed and sorted together with their positions, so equal ones
    become neighbours. A first sort of plain numbers, the upper half of the hash
    over the position, leaves few windows for the exact comparison. The covered
    words are then counted from left to right.
    """
    hashes = F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1),
        F.size(words) - 2,
    )
    upper = F.lit(-1 << 32)

    def covered(h: Column) -> Column:
        packed_windows = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(upper) + i))
        likely = bind(packed_windows, lambda found: _with_twin(found, lambda x: F.shiftright(x, 32)))
        exact = F.sort_array(
            F.transform(
                F.transform(likely, lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")),
                lambda at: F.struct(F.get(h, at).alias("h"), at.alias("at")),
            )
        )
        repeated = bind(exact, lambda found: _with_twin(found, lambda x: x.getField("h")))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x.getField("at"))),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, at: F.struct(
                (at + 3).alias("end"), (acc.getField("n") + at + 3 - F.greatest(acc.getField("end"), at)).alias("n")
            ),
            lambda acc: acc.getField("n"),
        )

    some = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(some)


def measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """All measures of a text as one struct; a null text measures like an empty one.

    Words are runs of anything but ASCII white space. Line measures count only
    lines that hold a word. Ratios of a text without words or lines are 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    cases = sorted({form for word in stop_words for form in (word, word.capitalize(), word.upper())})
    counts = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*cases))).cast("long").alias("n_stop_words"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
            bind(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct")
                ),
            ).alias("lines"),
        ),
    )

    def with_ratios(m: Column) -> Column:
        lines = m.getField("lines")
        n_words, n_lines = F.greatest(m.getField("n_words"), F.lit(1)), F.greatest(lines.getField("n"), F.lit(1))
        dup_lines = lines.getField("n") - lines.getField("distinct")
        plain = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")
        return F.struct(
            *[m.getField(name).alias(name) for name in plain],
            dup_lines.alias("n_dup_lines"),
            (m.getField("word_chars") / n_words).alias("mean_word_chars"),
            (m.getField("n_symbols") / n_words).alias("symbol_ratio"),
            (m.getField("n_exclamations") / n_words).alias("exclamation_ratio"),
            (m.getField("n_stop_words") / n_words).alias("stop_word_ratio"),
            (m.getField("n_repeat_words") / n_words).alias("repeat_ratio"),
            (dup_lines / n_lines).alias("dup_line_ratio"),
        )

    return bind(counts, with_ratios)


def failures(measured: Column, rules: Sequence[Rule]) -> Column:
    """Names of the broken rules, in the table's order."""
    return F.filter(F.array(*[F.when(rule.broken(measured), rule.name) for rule in rules]), lambda x: x.isNotNull())


def fit(text: Column, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = PROSE_RULES) -> Column:
    """True for a text that breaks no rule; as a filter, it measures each text once."""
    return bind(measures(text), lambda measured: F.size(failures(measured, [*base, *rules])) == 0)


def judge(
    df: DataFrame, text: str = "text", base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = PROSE_RULES
) -> DataFrame:
    """Add measures (struct), failed (names of broken rules), base_failed and kept to every row.

    A row is kept if it breaks no rule of either table. Columns of these four
    names are replaced, all others stay; an empty table stays empty.
    """
    measured = packed(df, measures=measures(col(text)))
    return unpacked(
        measured,
        measures=F.col("measures"),
        failed=failures(F.col("measures"), [*base, *rules]),
        base_failed=F.size(failures(F.col("measures"), base)) > 0,
        kept=F.size(failures(F.col("measures"), [*base, *rules])) == 0,
    )
