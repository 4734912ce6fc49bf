"""Quality filtering by weak supervision.

Requiring a document to pass every rule drops good text on each rule's false positives. Instead,
each rule votes, or abstains on borderline values. A label model estimates each rule's accuracy
from the corpus, and the resulting probability determines whether a document is kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.documents import unique_column_name
from casemart.llm.label_model import LabelModel, fit_label_model
from casemart.llm.text_signals import SIGNALS, text_signals
from casemart.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares ``signal / per`` against two thresholds.

    It votes true at or beyond ``good`` and false strictly beyond ``bad``. Either threshold may be
    the larger. It abstains (null) between them and when ``per`` is zero.
    """

    name: str
    signal: str
    per: str | None
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        value = F.try_divide(
            signals[self.signal], signals[self.per] if self.per else F.lit(1)
        )
        if self.good > self.bad:
            return F.when(value >= self.good, True).when(value < self.bad, False)
        return F.when(value <= self.good, True).when(value > self.bad, False)


RULES = (
    Rule("long_enough", "n_words", None, good=MIN_WORDS, bad=20),
    Rule("word_length", "word_chars", "n_words", good=7, bad=12),
    Rule("few_symbols", "n_symbols", "n_words", good=0.03, bad=0.15),
    Rule("mostly_letters", "n_letters", "word_chars", good=0.9, bad=0.7),
    Rule("few_capitals", "n_capitals", "n_letters", good=0.15, bad=0.5),
    Rule("real_words", "n_lettered_words", "n_words", good=0.85, bad=0.7),
    Rule("function_words", "n_function_words", "n_words", good=0.15, bad=0.05),
    Rule("varied_words", "n_distinct_words", "n_words", good=0.3, bad=0.1),
    Rule("few_echoes", "n_echoes", "n_words", good=0.05, bad=0.25),
    Rule("no_dominant_word", "n_top_word", "n_words", good=0.12, bad=0.25),
    Rule("few_repeats", "n_repeat_words", "n_words", good=0.2, bad=0.5),
    Rule("distinct_lines", "n_dup_lines", "n_lines", good=0.2, bad=0.5),
    Rule("whole_sentences", "n_closed_lines", "n_lines", good=0.8, bad=0.2),
)


def fit_rules(
    df: DataFrame, signals: Column, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows. No labels are needed."""
    votes = [rule.vote(F.col("signals")).alias(rule.name) for rule in rules]
    return fit_label_model(df.select(signals.alias("signals")).select(*votes))


def quality_probability(
    signals: Column, model: LabelModel, rules: Sequence[Rule]
) -> Column:
    """Return the posterior probability that a document is high quality, or 0 if it has no words."""
    posterior = model.posterior({rule.name: rule.vote(signals) for rule in rules})
    return F.when(signals["n_words"] > 0, posterior).otherwise(0.0)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add the text signals, ``base_failed``, ``quality_probability`` and ``kept`` to every row.

    ``base_failed`` flags documents rejected regardless of the votes: fewer than 50 words, or more
    than half of them in repeated n-grams. Any other document is kept if its probability is at least
    ``min_probability``. The text is scanned once to fit the model, unless one is given, and once to
    score; it is never shuffled. With ``keep_text=False`` it is scanned once and dropped, and the
    other columns are materialised.

    Null and empty texts have zero counts and fail. Ids are not used, so they may be null or
    duplicated, and each duplicate row is counted and scored. Empty input gives an empty result.
    Existing columns of the same name are overwritten.
    """
    signals_col = unique_column_name(docs, "signals")
    signals_df = docs.withColumn(signals_col, text_signals())
    signals = F.col(signals_col)
    if not keep_text:
        signals_df = materialize(signals_df.drop("text"))
    model = model or fit_rules(signals_df, signals, rules)

    n_words = signals["n_words"]
    is_repetitive = 100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    return (
        signals_df.withColumns({name: signals[name] for name in SIGNALS})
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("quality_probability", quality_probability(signals, model, rules))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
        )
        .drop(signals_col)
    )
