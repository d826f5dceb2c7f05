-- Each name that a remove request asks for.
SELECT DISTINCT argument AS name FROM requests WHERE kind = 'remove'
