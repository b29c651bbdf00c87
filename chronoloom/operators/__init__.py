"""Generic DataFrame operators with no banking logic. Each tolerates extreme skew, where one key holds most rows."""
