"""Column expressions shared by the operators. All run inside the JVM,
except ``normalize_text`` which needs Unicode composition."""

from pairscore.functions.text import words, word_count, bigrams, join_pair_text_col, normalized_text
from pairscore.functions.lexical import lexical_features, lexical_score, FEATURE_NAMES
from pairscore.functions.stats import pearson, round_float_tenths, round_ratio_tenths, mean_abs_error
from pairscore.functions.hashing import seeded_hash, seeded_uniform

__all__ = [
    "words", "word_count", "bigrams", "join_pair_text_col", "normalized_text",
    "lexical_score", "FEATURE_NAMES",
    "pearson", "round_float_tenths", "round_ratio_tenths", "mean_abs_error",
    "seeded_hash", "seeded_uniform",
]
