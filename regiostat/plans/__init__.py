"""Query plans: reports, election, offence, unemployment and wage analyses."""
