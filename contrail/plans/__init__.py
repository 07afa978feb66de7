"""End-to-end jobs: each reads its inputs, transforms them and writes its outputs."""
