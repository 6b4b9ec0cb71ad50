"""Chatbot message log processing: conversations, transcripts and rejected prompts."""
