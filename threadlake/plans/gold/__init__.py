"""Sentiment-labelled comments and the batch reports built from them."""
