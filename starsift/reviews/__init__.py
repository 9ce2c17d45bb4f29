"""Review text analysis: cleaning, term weighting, document-term matrix and lexicon sentiment."""
