"""Operators for preparing text corpora for language-model training: token
encoding and counting, near-duplicate detection, quality and toxicity scores,
pseudonyms for personal data, page text extraction, benchmark decontamination,
document fingerprints and web archives.

Every operator takes and returns Spark DataFrames. Python that runs inside
tasks works on Arrow batches, so the package must be importable on executors.
"""
