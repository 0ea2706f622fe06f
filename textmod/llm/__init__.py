"""Operators that prepare text for language-model training: deduplication, language
labels, token counts and files, scoring, decontamination and URL rules."""
