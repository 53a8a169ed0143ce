"""Batch inference jobs that apply pretrained models to tables and directories."""
