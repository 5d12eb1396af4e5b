"""The jobs that build and maintain the usage warehouse."""
