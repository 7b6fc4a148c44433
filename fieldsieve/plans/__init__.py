"""End-to-end jobs: each reads its inputs, runs the operators and publishes its outputs."""
