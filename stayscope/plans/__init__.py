"""End-to-end batch jobs that compose operators and write their outputs to a given folder."""
