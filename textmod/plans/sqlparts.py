"""Shared fragments of the DuckDB SQL that states what the jobs return.

The SQL is used by the test-suite as an independent statement of each
result over the same tables (registered as views under their table names)."""

from __future__ import annotations

from textmod.functions import lexicons as lx

LABEL_LIST = ", ".join(lx.LABELS)

# Current score rows: newest scored_at, then smallest values, nulls first.
CURRENT_SCORES_CTE = f"""
cur AS (
  SELECT *, error IS NOT NULL AS failed FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY comment_id, model ORDER BY scored_at DESC,
    toxic NULLS FIRST, severe_toxic NULLS FIRST, obscene NULLS FIRST, threat NULLS FIRST,
    insult NULLS FIRST, identity_hate NULLS FIRST, irony_score NULLS FIRST, error NULLS FIRST) = 1
),
ok AS (
  SELECT * FROM cur
  WHERE error IS NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in lx.LABELS)}
)"""

OVERALL_SQL = f"greatest({LABEL_LIST})"


def level_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {lx.SAFE_BELOW} THEN 'safe' "
            f"WHEN {x} < {lx.CAUTION_BELOW} THEN 'caution' ELSE 'toxic' END")


def threshold_case(model_col: str, label: str) -> str:
    parts = " ".join(f"WHEN {model_col} = '{m}' THEN {lx.thresholds_for(m)[label]}" for m in lx.MODEL_THRESHOLDS)
    return f"(CASE {parts} ELSE 0.5 END)"


def thresholds_values() -> str:
    """VALUES rows (model, label, threshold) for every known model."""
    rows = [f"('{m}', '{lab}', {lx.thresholds_for(m)[lab]})" for m in lx.MODEL_THRESHOLDS for lab in lx.LABELS]
    return "VALUES " + ", ".join(rows)


# (model, comment_id, label, score, y) for usable current scores and annotated labels.
ELEMENTS_CTE = CURRENT_SCORES_CTE + f""",
elems AS (
  SELECT o.model, o.comment_id, u.label, u.score, u.y FROM ok o JOIN heldout_labels l USING (comment_id),
  LATERAL (VALUES {', '.join(f"('{c}', o.{c}, l.{c})" for c in lx.LABELS)}) u(label, score, y)
  WHERE l.toxic <> -1
)"""


def sq(word: str) -> str:
    """A SQL string literal."""
    return "'" + word.replace("'", "''") + "'"


def trimmed_sql(x: str) -> str:
    """``x`` without white space of any kind at its ends."""
    space = "[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]"
    return f"regexp_replace({x}, '^{space}+|{space}+$', '', 'g')"


def str_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def clean_strict_sql(x: str, stop=lx.STOP_WORDS) -> str:
    """DuckDB statement of the strict cleaner (Python-style lowercasing of 'İ')."""
    t = f"lower(replace(coalesce({x}, ''), 'İ', 'i' || chr(775)))"
    t = f"regexp_replace({t}, '<[^>\\n]*>', '', 'g')"
    t = f"regexp_replace({t}, '(?:http|www)[^\\s\\p{{Z}}\\x0B\\x1C-\\x1F\\x85]+', '', 'g')"
    t = f"regexp_replace({t}, '[\\p{{L}}\\p{{N}}_]*\\p{{Nd}}[\\p{{L}}\\p{{N}}_]*', '', 'g')"
    return (f"array_to_string(list_filter(regexp_extract_all({t}, '[a-z]+'), "
            f"lambda w: NOT list_contains({str_list(stop)}, w)), ' ')")


def clean_multilingual_sql(x: str, stop=lx.STOP_WORDS) -> str:
    t = f"lower(replace(coalesce({x}, ''), 'İ', 'i'))"
    t = f"regexp_replace({t}, '<[^>\\n]*>', '', 'g')"
    t = f"regexp_replace({t}, '(?:http|www)[^\\s\\p{{Z}}\\x0B\\x1C-\\x1F\\x85]+', '', 'g')"
    return (f"array_to_string(list_filter(regexp_extract_all({t}, '[a-zığüşöç]+'), "
            f"lambda w: NOT list_contains({str_list(stop)}, w)), ' ')")


def clean_preserving_sql(x: str, stop=lx.STOP_WORDS, protected=lx.PROTECTED_WORDS) -> str:
    reduced = [w for w in stop if w not in set(protected)]
    t = f"lower(replace(coalesce({x}, ''), 'İ', 'i' || chr(775)))"
    t = f"regexp_replace({t}, '\\{{\\{{[^\\n]*?\\}}\\}}', '', 'g')"
    t = f"regexp_replace({t}, '<[^>\\n]*>', '', 'g')"
    t = f"regexp_replace({t}, '(?:http|www)[^\\s\\p{{Z}}\\x0B\\x1C-\\x1F\\x85]+', '', 'g')"
    return (f"array_to_string(list_filter(regexp_extract_all({t}, '[a-z]+'), "
            f"lambda w: length(w) >= 2 AND NOT list_contains({str_list(reduced)}, w)), ' ')")


# Clean training corpus: strictly cleaned rows that keep some text, repeats kept.
CLEAN_CORPUS_CTE = f"""
corpus AS (
  SELECT comment_id, {clean_strict_sql('comment_text')} AS cleaned_text, {LABEL_LIST}
  FROM train_comments
),
clean AS (SELECT * FROM corpus WHERE cleaned_text <> '')"""


def n_words_sql(x: str) -> str:
    return f"CASE WHEN {x} = '' THEN 0 ELSE len(string_split({x}, ' ')) END"


def seeded_hash_sql(*keys: str) -> str:
    inner = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"md5('{lx.SEED}:' || {inner})"
