"""Multi-step jobs: all-or-nothing registration of deliveries and the
end-to-end CSV load and report."""
