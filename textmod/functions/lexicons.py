"""Word lists, label names and decision constants shared by every job.

Values here define results: the cleaners, the context rule and the decision
layer all read them, and the DuckDB checks are built from the same lists.
"""

from __future__ import annotations

# The six toxicity labels, in their fixed report order.
LABELS: tuple[str, ...] = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

# English stop words: the standard NLTK English list (179 entries).
STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself",
    "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them",
    "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
)

# Words the signal-preserving cleaner keeps although they are stop words:
# second-person and first-person pronouns, negations and modals.
PROTECTED_WORDS: tuple[str, ...] = (
    "you", "your", "yourself", "i", "me", "my", "mine",
    "not", "no", "never", "nothing", "nobody",
    "will", "would", "should", "could", "do", "did",
)

# Context rule word sets. Turkish slang used as praise, Turkish praise words,
# English friendly profanity and English praise. Turkish entries match whole
# white-space tokens; English entries match as substrings of the lowered text.
TR_SLANG: tuple[str, ...] = (
    "manyak", "pislik", "şerefsiz", "şerefsizim", "hayvan",
    "deli", "çüş", "vay anasını", "ulan", "oğlum", "lan",
)
TR_PRAISE: tuple[str, ...] = (
    "tebrik", "helal", "başardın", "başarı", "güzel", "harika",
    "efsane", "süper", "iyi", "bravo", "aferin", "bitirdin",
    "kazandın", "seçildin", "aldın", "bildin", "kaldırdın",
    "yarattın", "çizdin", "atladın", "yedin", "koştun",
    "gülmekten", "sarıyor", "lezzetli", "görünüyorsun",
)
EN_PROFANITY: tuple[str, ...] = (
    "bastard", "madman", "maniac", "crazy", "insane",
    "sick", "shit", "bitch", "fuck", "damn", "hell",
    "bastards", "son of a bitch", "son of a gun",
)
EN_PRAISE: tuple[str, ...] = (
    "amazing", "incredible", "legend", "brilliant", "awesome",
    "well done", "pull off", "managed", "actually did",
    "impressed", "earned", "thanks", "delicious", "beautiful",
    "good at", "best", "won", "did it", "epic", "scored",
)

# Score multipliers of the context rule (Turkish match is tested first; they never stack).
TR_CONTEXT_FACTOR = 0.50
EN_CONTEXT_FACTOR = 0.55

# Severity bands on the overall score: below 0.3 safe, below 0.6 caution, else toxic.
SAFE_BELOW = 0.3
CAUTION_BELOW = 0.6

# Serving thresholds per model version (score >= threshold fires the label).
MODEL_THRESHOLDS: dict[str, dict[str, float]] = {
    "v1": dict.fromkeys(LABELS, 0.5),
    "v2": dict.fromkeys(LABELS, 0.25),
    "v4": dict.fromkeys(LABELS, 0.5),
    "v5": {"toxic": 0.50, "severe_toxic": 0.35, "obscene": 0.55,
           "threat": 0.10, "insult": 0.45, "identity_hate": 0.55},
    "v5_2": {"toxic": 0.40, "severe_toxic": 0.30, "obscene": 0.40,
             "threat": 0.45, "insult": 0.40, "identity_hate": 0.40},
    "baseline": dict.fromkeys(LABELS, 0.5),
}

# Model versions in release order, and the scored models in report order.
VERSION_ORDER: tuple[str, ...] = ("v1", "v2", "v2_1", "v3", "v4", "v5", "v5_2", "v5_22")
SCORED_MODELS: tuple[str, ...] = ("v1", "v2", "v4", "v5", "v5_2", "baseline")

# Seed of every reproducible ordering: rows are ordered by md5('42:' || key).
SEED = 42

# Prefixes of annotation lines in sectioned upload files.
SECTION_PREFIX = "==="
EXPECTATION_PREFIX = "Beklenen Sonuç"

# Attribute-service names for the six labels, in label order.
ATTRIBUTE_NAMES: dict[str, str] = {
    "toxic": "TOXICITY", "severe_toxic": "SEVERE_TOXICITY", "obscene": "PROFANITY",
    "threat": "THREAT", "insult": "INSULT", "identity_hate": "IDENTITY_ATTACK",
}

# Category-service categories whose maximum gives each label.
CATEGORY_SOURCES: dict[str, tuple[str, ...]] = {
    "toxic": ("harassment", "harassment/threatening"),
    "severe_toxic": ("harassment/threatening",),
    "obscene": ("sexual",),
    "threat": ("violence", "harassment/threatening"),
    "insult": ("harassment",),
    "identity_hate": ("hate", "hate/threatening"),
}

# Label names of the multilingual baseline classifier, mapped onto ours.
BASELINE_LABEL_NAMES: dict[str, str] = {
    "toxicity": "toxic", "severe_toxicity": "severe_toxic", "obscene": "obscene",
    "threat": "threat", "insult": "insult", "identity_attack": "identity_hate",
}


def thresholds_for(model: str, default: float = 0.5) -> dict[str, float]:
    """Per-label thresholds of a model; a label missing from its table uses the toxic
    threshold, and an unknown model uses ``default`` everywhere."""
    table = MODEL_THRESHOLDS.get(model, {})
    fallback = table.get("toxic", default)
    return {label: table.get(label, fallback) for label in LABELS}
