"""SQL over pipeline layers."""
