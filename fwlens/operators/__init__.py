"""DataFrame -> DataFrame steps; none of them triggers an action unless documented."""
