"""Declared schemas of the nine target tables and the shape of the parser's tables.

The target tables are fixed and declared, never inferred. Each entry below is the
column list of one table in declaration order (Spark DDL), followed by its unique
key and its NOT NULL columns. Floats of the original row store are widened to
DOUBLE. The parser's tables carry lineage columns (``ds``, ``archive``, ``demo``,
``pos``) and the target's columns without ``ds`` and ``matchID``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Lineage columns that every parsed event row carries: the day that landed the
# archive, the archive path, the replay member name and the row's position in
# the parser's output for that replay.
LINEAGE = ("ds", "archive", "demo", "pos")

# Declared target tables, in declaration order (Spark DDL).
FRAMES_DDL = (
    "ds STRING, matchID STRING, roundNum INT, tick INT, seconds DOUBLE, ctTeamName STRING, ctEqVal INT, "
    "ctAlivePlayers INT, ctUtility INT, tTeamName STRING, tEqVal INT, tAlivePlayers INT, tUtility INT"
)
ROUNDS_DDL = (
    "ds STRING, matchID STRING, roundNum INT, mapName STRING, startTick INT, freezeTimeEndTick INT, "
    "endTick INT, endOfficialTick INT, tScore INT, ctScore INT, endTScore INT, endCTScore INT, "
    "tTeam STRING, ctTeam STRING, winningSide STRING, winningTeam STRING, losingTeam STRING, "
    "roundEndReason STRING, ctFreezeTimeEndEqVal INT, ctRoundStartEqVal INT, ctRoundSpendMoney INT, "
    "ctBuyType STRING, tFreezeTimeEndEqVal INT, tRoundStartEqVal INT, tRoundSpendMoney INT, "
    "tBuyType STRING"
)
KILLS_DDL = (
    "ds STRING, matchID STRING, tick INT, seconds DOUBLE, clockTime STRING, attackerSteamID STRING, "
    "attackerName STRING, attackerTeam STRING, attackerSide STRING, attackerX DOUBLE, attackerY DOUBLE, "
    "attackerZ DOUBLE, attackerViewX DOUBLE, attackerViewY DOUBLE, victimSteamID STRING, "
    "victimName STRING, victimTeam STRING, victimSide STRING, victimX DOUBLE, victimY DOUBLE, "
    "victimZ DOUBLE, victimViewX DOUBLE, victimViewY DOUBLE, assisterSteamID STRING, assisterName STRING, "
    "assisterTeam STRING, assisterSide STRING, isSuicide BOOLEAN, isTeamkill BOOLEAN, "
    "isWallbang BOOLEAN, penetratedObjects INT, isFirstKill BOOLEAN, "
    "isHeadshot BOOLEAN, victimBlinded BOOLEAN, attackerBlinded BOOLEAN, "
    "flashThrowerSteamID STRING, flashThrowerName STRING, flashThrowerTeam STRING, "
    "flashThrowerSide STRING, noScope BOOLEAN, thruSmoke BOOLEAN, distance DOUBLE, "
    "isTrade BOOLEAN, playerTradedName STRING, playerTradedTeam STRING, "
    "playerTradedSteamID STRING, playerTradedSide STRING, weapon STRING, weaponClass STRING, "
    "roundNum INT, mapName STRING"
)
DAMAGES_DDL = (
    "ds STRING, tick INT, seconds DOUBLE, clockTime STRING, attackerSteamID STRING, attackerName STRING, "
    "attackerTeam STRING, attackerSide STRING, attackerX DOUBLE, attackerY DOUBLE, attackerZ DOUBLE, "
    "attackerViewX DOUBLE, attackerViewY DOUBLE, attackerStrafe DOUBLE, victimSteamID STRING, "
    "victimName STRING, victimTeam STRING, victimSide STRING, victimX DOUBLE, victimY DOUBLE, "
    "victimZ DOUBLE, victimViewX DOUBLE, victimViewY DOUBLE, weapon STRING, weaponClass STRING, "
    "hpDamage INT, hpDamageTaken INT, armorDamage INT, armorDamageTaken INT, hitGroup STRING, "
    "isFriendlyFire BOOLEAN, distance DOUBLE, zoomLevel INT, roundNum INT, matchID STRING, "
    "mapName STRING"
)
GRENADES_DDL = (
    "ds STRING, throwTick INT, destroyTick INT, throwSeconds DOUBLE, throwClockTime STRING, "
    "destroySeconds DOUBLE, destroyClockTime STRING, throwerSteamID STRING, throwerName STRING, "
    "throwerTeam STRING, throwerSide STRING, throwerX DOUBLE, throwerY DOUBLE, throwerZ DOUBLE, "
    "grenadeType STRING, grenadeX DOUBLE, grenadeY DOUBLE, grenadeZ DOUBLE, entityId STRING, "
    "roundNum INT, matchID STRING, mapName STRING"
)
FLASHES_DDL = (
    "tick INT, ds STRING, seconds DOUBLE, clockTime STRING, attackerSteamID STRING, attackerName STRING, "
    "attackerTeam STRING, attackerSide STRING, attackerX DOUBLE, attackerY DOUBLE, attackerZ DOUBLE, "
    "attackerViewX DOUBLE, attackerViewY DOUBLE, playerSteamID STRING, playerName STRING, "
    "playerTeam STRING, playerSide STRING, playerX DOUBLE, playerY DOUBLE, playerZ DOUBLE, "
    "playerViewX DOUBLE, playerViewY DOUBLE, flashDuration DOUBLE, roundNum INT, matchID STRING, "
    "mapName STRING"
)
WEAPON_FIRES_DDL = (
    "tick INT, ds STRING, seconds DOUBLE, clockTime STRING, playerSteamID STRING, playerName STRING, "
    "playerTeam STRING, playerSide STRING, playerX DOUBLE, playerY DOUBLE, playerZ DOUBLE, "
    "playerViewX DOUBLE, playerViewY DOUBLE, playerStrafe DOUBLE, weapon STRING, weaponClass STRING, "
    "ammoInMagazine INT, ammoInReserve INT, zoomLevel INT, roundNum INT, matchID STRING, mapName STRING"
)
BOMB_EVENTS_DDL = (
    "tick INT, seconds DOUBLE, clockTime STRING, ds STRING, playerSteamID STRING, playerName STRING, "
    "playerTeam STRING, playerX DOUBLE, playerY DOUBLE, playerZ DOUBLE, bombAction STRING, "
    "bombSite STRING, roundNum INT, matchID STRING, mapName STRING"
)
PLAYER_FRAMES_DDL = (
    "roundNum INT, tick INT, seconds DOUBLE, side STRING, ds STRING, teamName STRING, steamID STRING, "
    "name STRING, team STRING, x DOUBLE, y DOUBLE, z DOUBLE, eyeX DOUBLE, eyeY DOUBLE, eyeZ DOUBLE, "
    "velocityX DOUBLE, velocityY DOUBLE, velocityZ DOUBLE, viewX DOUBLE, viewY DOUBLE, hp INT, armor INT, "
    "activeWeapon STRING, flashGrenades INT, smokeGrenades INT, heGrenades INT, fireGrenades INT, "
    "totalUtility INT, lastPlaceName STRING, isAlive BOOLEAN, isBot BOOLEAN, "
    "isBlinded BOOLEAN, isAirborne BOOLEAN, isDucking BOOLEAN, "
    "isDuckingInProgress BOOLEAN, isUnDuckingInProgress BOOLEAN, "
    "isDefusing BOOLEAN, isPlanting BOOLEAN, isReloading BOOLEAN, "
    "isInBombZone BOOLEAN, isInBuyZone BOOLEAN, isStanding BOOLEAN, "
    "isScoped BOOLEAN, isWalking BOOLEAN, isUnknown BOOLEAN, spotters STRING, "
    "equipmentValue INT, equipmentValueFreezetimeEnd INT, equipmentValueRoundStart INT, cash INT, "
    "cashSpendThisRound INT, cashSpendTotal INT, hasHelmet BOOLEAN, hasDefuse BOOLEAN, "
    "hasBomb BOOLEAN, ping INT, zoomLevel INT, matchID STRING, mapName STRING"
)

# The ten NOT NULL booleans of Kills, the one of Damages and the nineteen of PlayerFrames.
KILLS_REQUIRED = (
    "isSuicide", "isTeamkill", "isWallbang", "isFirstKill", "isHeadshot",
    "victimBlinded", "attackerBlinded", "noScope", "thruSmoke", "isTrade",
)
DAMAGES_REQUIRED = ("isFriendlyFire",)
PLAYER_FRAMES_REQUIRED = (
    "isAlive", "isBot", "isBlinded", "isAirborne", "isDucking", "isDuckingInProgress",
    "isUnDuckingInProgress", "isDefusing", "isPlanting", "isReloading", "isInBombZone",
    "isInBuyZone", "isStanding", "isScoped", "isWalking", "isUnknown",
    "hasHelmet", "hasDefuse", "hasBomb",
)

# Longest text a declared STRING column may hold (VARCHAR(255)).
MAX_TEXT = 255


_TYPES = {"STRING": T.StringType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
          "BOOLEAN": T.BooleanType(), "BIGINT": T.LongType()}


def ddl_schema(ddl: str) -> T.StructType:
    """A flat ``name TYPE, ...`` column list as a StructType (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """One target table: its parsed source, declared columns, keys and constraints."""

    name: str            # parsed table name, e.g. "kills"
    target: str          # declared table name, e.g. "Kills"
    document_key: str    # array name inside a replay document, e.g. "kills"
    ddl: str
    key: tuple[str, ...]
    wide_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    fill_zero: tuple[str, ...] = ()       # NULL/NaN replaced by 0 before the cast
    drop_parser: tuple[str, ...] = ()     # parser columns dropped before stamping

    @property
    def schema(self) -> T.StructType:
        return ddl_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def text_columns(self) -> list[str]:
        """Declared STRING columns that come from the parser (lineage excluded)."""
        return [f.name for f in self.schema.fields
                if isinstance(f.dataType, T.StringType) and f.name not in ("ds", "matchID")]

    @property
    def parser_columns(self) -> list[str]:
        """Declared columns the parser supplies: all but ``ds`` and ``matchID``."""
        return [c for c in self.columns if c not in ("ds", "matchID")]

    def key_for(self, keys: str) -> tuple[str, ...]:
        if keys == "declared":
            return self.key
        if keys == "wide":
            return self.wide_key
        raise ValueError(f"keys must be 'declared' or 'wide', not {keys!r}")


# The eight loaded tables, in the order the daily job loads them.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("bomb_events", "BombEvents", "bombEvents", BOMB_EVENTS_DDL,
                  ("matchID", "tick", "mapName"),
                  ("matchID", "tick", "mapName", "playerSteamID", "bombAction")),
        TableSpec("damages", "Damages", "damages", DAMAGES_DDL,
                  ("matchID", "tick", "mapName"),
                  ("matchID", "tick", "mapName", "attackerSteamID", "victimSteamID", "weapon", "hitGroup"),
                  required=DAMAGES_REQUIRED, fill_zero=("zoomLevel",)),
        TableSpec("flashes", "Flashes", "flashes", FLASHES_DDL,
                  ("matchID", "tick", "mapName"),
                  ("matchID", "tick", "mapName", "attackerSteamID", "playerSteamID"),
                  drop_parser=("matchId",)),
        TableSpec("grenades", "Grenades", "grenades", GRENADES_DDL,
                  ("matchID", "throwTick", "mapName"),
                  ("matchID", "throwTick", "mapName", "entityId")),
        TableSpec("kills", "Kills", "kills", KILLS_DDL,
                  ("matchID", "tick", "mapName"),
                  ("matchID", "tick", "mapName", "victimSteamID"),
                  required=KILLS_REQUIRED),
        TableSpec("player_frames", "PlayerFrames", "playerFrames", PLAYER_FRAMES_DDL,
                  ("matchID", "tick", "mapName"),
                  ("matchID", "tick", "mapName", "steamID"),
                  required=PLAYER_FRAMES_REQUIRED),
        TableSpec("rounds", "Rounds", "rounds", ROUNDS_DDL,
                  ("matchID", "startTick"),
                  ("matchID", "startTick", "mapName")),
        TableSpec("weapon_fires", "WeaponFires", "weaponFires", WEAPON_FIRES_DDL,
                  ("matchID", "tick", "playerSteamID", "mapName"),
                  ("matchID", "tick", "playerSteamID", "mapName")),
    )
}

# Frames is declared but never loaded from the parser; team_frames can fill it.
FRAMES = TableSpec("frames", "Frames", "frames", FRAMES_DDL,
                   ("matchID", "tick", "roundNum"), ("matchID", "tick", "roundNum"))

ALL_TARGETS: dict[str, TableSpec] = {**TABLES, "frames": FRAMES}

# Event tables whose time column is ``tick`` (grenades use ``throwTick``).
TICK_TABLES = ("kills", "damages", "flashes", "weapon_fires", "bomb_events", "player_frames")


def tick_column(table: str) -> str:
    return "throwTick" if table == "grenades" else "tick"


def spec(table: str) -> TableSpec:
    try:
        return TABLES[table]
    except KeyError:
        raise ValueError(f"unknown event table {table!r}; expected one of {sorted(TABLES)}") from None
