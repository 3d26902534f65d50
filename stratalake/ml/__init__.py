"""Learned models over pipeline layers."""
