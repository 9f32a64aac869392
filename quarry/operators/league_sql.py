"""Reference SQL (DuckDB dialect) stating what the league operators return.

Each constant reads the raw ``shots`` view and is written in a different form
from the Spark operator (joins back to the last shot instead of ``max_by``,
explicit unions instead of ``inline``), so the tests compare two independent
derivations of the same result.
"""

GAMES_SQL = """
WITH shots_once AS (SELECT DISTINCT * FROM shots),
last_id AS (
  SELECT season, game_id, max(shotID) AS shotID,
         max(CASE WHEN event = 'GOAL' THEN time END) AS max_goal_time
  FROM shots_once GROUP BY season, game_id
)
SELECT l.season, l.game_id, s.homeTeamCode, s.awayTeamCode, s.isPlayOffGame,
       CAST(s.homeTeamGoals + CASE WHEN s.event = 'GOAL' AND s.team = 'HOME' THEN 1 ELSE 0 END AS INTEGER) AS homeTeamGoals,
       CAST(s.awayTeamGoals + CASE WHEN s.event = 'GOAL' AND s.team = 'AWAY' THEN 1 ELSE 0 END AS INTEGER) AS awayTeamGoals,
       CAST(CASE WHEN s.event <> 'GOAL' AND s.homeTeamGoals = 0 AND s.awayTeamGoals = 0 THEN 0
                 ELSE l.max_goal_time END AS INTEGER) AS lastGoalTime
FROM last_id l JOIN shots_once s
  ON s.season = l.season AND s.game_id = l.game_id AND s.shotID = l.shotID
"""

_SIDES = f"""
sides AS (
  SELECT season, game_id, isPlayOffGame, lastGoalTime, homeTeamCode AS teamCode, 'home' AS venue,
         homeTeamGoals AS goalsScored, awayTeamGoals AS goalsConceded FROM ({GAMES_SQL})
  UNION ALL
  SELECT season, game_id, isPlayOffGame, lastGoalTime, awayTeamCode, 'away',
         awayTeamGoals, homeTeamGoals FROM ({GAMES_SQL})
)"""

GAME_POINTS_SQL = f"""
WITH {_SIDES}
SELECT season, game_id, teamCode, venue, goalsScored, goalsConceded,
  CAST(CASE
    WHEN goalsScored > goalsConceded THEN CASE WHEN lastGoalTime >= 3600 THEN 2 ELSE 3 END
    WHEN goalsScored = goalsConceded THEN 1
    ELSE CASE WHEN lastGoalTime >= 3600 THEN 1 ELSE 0 END
  END AS INTEGER) AS points
FROM sides WHERE isPlayOffGame = 0
"""

GAME_POINTS_AS_CODED_SQL = f"""
WITH {_SIDES}
SELECT season, game_id, teamCode, venue, goalsScored, goalsConceded,
  CAST(CASE
    WHEN goalsScored > goalsConceded AND lastGoalTime < 3600 THEN 3
    WHEN goalsScored > goalsConceded AND lastGoalTime >= 3600 THEN 2
    WHEN goalsScored = goalsConceded AND lastGoalTime < 3600 THEN 1
    WHEN goalsScored < goalsConceded AND lastGoalTime >= 3600 THEN 1
    ELSE 0
  END AS INTEGER) AS points
FROM sides WHERE isPlayOffGame = 0
"""

VENUE_SPLITS_SQL = f"""
SELECT season, teamCode, venue,
  CAST(sum(CASE WHEN points >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN points < 2 THEN 1 ELSE 0 END) AS BIGINT) AS losses,
  CAST(sum(goalsScored) AS BIGINT) AS goalsScored,
  CAST(sum(goalsConceded) AS BIGINT) AS goalsConceded,
  CAST(sum(points) AS BIGINT) AS points
FROM ({GAME_POINTS_SQL}) GROUP BY season, teamCode, venue
"""

REGULAR_STANDINGS_SQL = f"""
SELECT season, teamCode, CAST(count(*) AS BIGINT) AS games,
  CAST(sum(CASE WHEN points >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN points < 2 THEN 1 ELSE 0 END) AS BIGINT) AS losses,
  CAST(sum(goalsScored) AS BIGINT) AS goalsScored,
  CAST(sum(goalsConceded) AS BIGINT) AS goalsConceded,
  CAST(sum(points) AS BIGINT) AS points
FROM ({GAME_POINTS_SQL}) GROUP BY season, teamCode
"""

REGULAR_WORST_SQL = f"""
WITH st AS ({REGULAR_STANDINGS_SQL})
SELECT st.* FROM st
JOIN (SELECT season, min(points) AS points FROM st GROUP BY season) m
  ON st.season = m.season AND st.points = m.points
"""

REGULAR_WORST_IN_SEASON_SQL = f"""
SELECT * FROM ({REGULAR_STANDINGS_SQL}) WHERE season = 2022
ORDER BY points ASC, teamCode ASC LIMIT 1
"""

STANDINGS_RANKED_SQL = f"""
WITH st AS ({REGULAR_STANDINGS_SQL})
SELECT a.season, a.teamCode,
  CAST(1 + (SELECT count(*) FROM st b WHERE b.season = a.season AND b.points > a.points) AS INTEGER) AS place,
  a.games, a.wins, a.losses, a.goalsScored, a.goalsConceded, a.points
FROM st a
"""

PLAYOFF_RECORDS_SQL = f"""
WITH {_SIDES}
SELECT season, teamCode,
  CAST(sum(CASE WHEN goalsScored <> goalsConceded THEN 1 ELSE 0 END) AS BIGINT) AS games,
  CAST(sum(CASE WHEN goalsScored > goalsConceded THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN goalsScored < goalsConceded THEN 1 ELSE 0 END) AS BIGINT) AS losses
FROM sides WHERE isPlayOffGame = 1 GROUP BY season, teamCode
"""

PLAYOFF_BEST_SQL = f"""
WITH r AS ({PLAYOFF_RECORDS_SQL})
SELECT r.* FROM r
JOIN (SELECT season, max(wins) AS wins FROM r GROUP BY season) m
  ON r.season = m.season AND r.wins = m.wins
"""

PLAYOFF_BEST_AS_CODED_SQL = f"""
WITH r AS ({PLAYOFF_RECORDS_SQL})
SELECT r.* FROM r
WHERE r.wins IN (SELECT max(wins) FROM r GROUP BY season)
"""

PLAYOFF_BEST_IN_SEASON_SQL = f"""
SELECT * FROM ({PLAYOFF_RECORDS_SQL}) WHERE season = 2022
ORDER BY wins DESC, teamCode ASC LIMIT 1
"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH g AS ({GAMES_SQL}),
teams AS (
  SELECT season, homeTeamCode AS teamCode FROM g
  UNION SELECT season, awayTeamCode FROM g
),
st AS ({REGULAR_STANDINGS_SQL}),
po AS ({PLAYOFF_RECORDS_SQL})
SELECT t.season, t.teamCode,
  CAST(coalesce(st.games, 0) AS BIGINT) AS regular_games,
  CAST(coalesce(st.wins, 0) AS BIGINT) AS regular_wins,
  CAST(coalesce(st.points, 0) AS BIGINT) AS regular_points,
  CAST(coalesce(po.games, 0) AS BIGINT) AS playoff_games,
  CAST(coalesce(po.wins, 0) AS BIGINT) AS playoff_wins,
  CAST(coalesce(po.losses, 0) AS BIGINT) AS playoff_losses
FROM teams t
LEFT JOIN st ON st.season = t.season AND st.teamCode = t.teamCode
LEFT JOIN po ON po.season = t.season AND po.teamCode = t.teamCode
"""

GAME_GOAL_AUDIT_SQL = f"""
WITH g AS ({GAMES_SQL}),
goal_rows AS (
  SELECT season, game_id,
    count(DISTINCT CASE WHEN event = 'GOAL' AND team = 'HOME' THEN shotID END) AS h,
    count(DISTINCT CASE WHEN event = 'GOAL' AND team = 'AWAY' THEN shotID END) AS a
  FROM shots GROUP BY season, game_id
)
SELECT g.season, g.game_id, CAST(r.h AS BIGINT) AS home_goal_rows, CAST(r.a AS BIGINT) AS away_goal_rows,
  g.homeTeamGoals, g.awayTeamGoals,
  (r.h = g.homeTeamGoals AND r.a = g.awayTeamGoals) AS consistent
FROM g JOIN goal_rows r ON r.season = g.season AND r.game_id = g.game_id
"""

SCORING_RUNS_SQL = f"""
WITH game AS ({GAMES_SQL}),
goal AS (
  SELECT DISTINCT season, game_id, shotID, time, lower(team) AS venue FROM shots
  WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY')
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY season, game_id ORDER BY time, shotID) AS place,
         row_number() OVER (PARTITION BY season, game_id, venue ORDER BY time, shotID) AS own_place
  FROM goal
),
run AS (
  SELECT season, game_id, venue, count(*) AS goals, min(time) AS first, max(time) AS last, min(place) AS place
  FROM placed GROUP BY season, game_id, venue, place - own_place
),
best AS (SELECT *, row_number() OVER (PARTITION BY season, game_id, venue ORDER BY goals DESC, place) AS no FROM run),
side AS (
  SELECT season, game_id, 'home' AS venue, homeTeamCode AS teamCode FROM game
  UNION ALL SELECT season, game_id, 'away', awayTeamCode FROM game
)
SELECT s.season, s.game_id, s.venue, s.teamCode, coalesce(b.goals, 0) AS longest_run, b.first AS run_start, b.last AS run_end
FROM side s LEFT JOIN best b ON b.season = s.season AND b.game_id = s.game_id AND b.venue = s.venue AND b.no = 1
"""
