"""One function per job, taking a session and the folder of stored tables, plus reference SQL."""
