"""Preparing text, chats and web pages as training data for language models."""
