"""Operators that prepare text corpora for language-model training: filtering, deduplication,
decontamination, language and quality scoring, main-text extraction and source mixing."""
