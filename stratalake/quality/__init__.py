"""Load validation: count reconciliation and the 16-field record contract."""
