"""Training-data operators for language models: archives, secret scans,
near-duplicates, nearest neighbours, language, toxicity and quality scores,
benchmark decontamination, URL filters and sequence packing."""
